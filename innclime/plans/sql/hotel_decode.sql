SELECT m.msg_id, m.status, h.* EXCLUDE (msg_id, us)
FROM messages m LEFT JOIN sent_hotels h ON m.msg_id = h.msg_id WHERE topic = 'hotel'
