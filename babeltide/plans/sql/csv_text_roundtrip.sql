SELECT DISTINCT sub_id, rev, body FROM submissions
