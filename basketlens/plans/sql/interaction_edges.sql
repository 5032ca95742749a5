SELECT * EXCLUDE (last_event_at) FROM touched
