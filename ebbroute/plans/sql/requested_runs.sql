-- uses: checked_requests
SELECT * FROM checked_requests WHERE status = 'done'
