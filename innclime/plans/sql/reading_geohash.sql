SELECT msg_id, cell, cell || '/' || coalesce(wthr_date, 'null') AS cell_key FROM feed
