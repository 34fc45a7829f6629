-- uses: calendar_days
SELECT * FROM calendar_days
