SELECT _id, createdDate, lastLogin, state, role, active
FROM clean_users_x
