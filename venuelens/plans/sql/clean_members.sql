-- Member feed without friend lists; text fields trimmed of spaces.
SELECT average_stars, compliment_cool, compliment_cute, compliment_funny, compliment_hot,
       compliment_list, compliment_more, compliment_note, compliment_photos, compliment_plain,
       compliment_profile, compliment_writer, cool, trim(elite, ' ') AS elite, fans, funny,
       trim(name, ' ') AS name, review_count, useful, trim(user_id, ' ') AS user_id,
       trim(member_since, ' ') AS member_since
FROM members
