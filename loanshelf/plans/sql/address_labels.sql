SELECT member_id, concat(first_name, ' ', last_name) AS addressee, address1 AS street, address2 AS town, post_code
FROM members
