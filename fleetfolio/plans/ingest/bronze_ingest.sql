SELECT decode(value) AS raw_json FROM ev_messages
