-- Streaming gives the users of a batch load, with the time of their latest play.
{{latest_users}}
