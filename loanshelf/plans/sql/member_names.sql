SELECT member_id, concat(first_name, ' ', last_name) AS full_name FROM members
