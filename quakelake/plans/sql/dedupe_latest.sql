{latest_event_log}
