-- The access log with each request's UTC time and day, and the days since the log began.
SELECT *, make_timestamp(epoch_us(started_at)) AS utc, utc::DATE AS day,
       day - make_timestamp(epoch_us(min(started_at) OVER ()))::DATE AS age
FROM access_logs
