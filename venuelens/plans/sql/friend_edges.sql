-- One directed edge per listed friend.
SELECT trim(user_id, ' ') AS user_id, trim(unnest(string_split(friends, ',')), ' ') AS friends
FROM members
