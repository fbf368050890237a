SELECT member_id, email FROM members WHERE email LIKE '%_@_%._%'
