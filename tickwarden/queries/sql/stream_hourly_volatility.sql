WITH ticks AS {stream_dedup}
SELECT * FROM {_hours_of_ticks}
