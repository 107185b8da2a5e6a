SELECT DISTINCT sent_at, strftime(timezone('UTC', sent_at), '%Y%m%d_%H%M%S') AS run_id FROM transport_log
