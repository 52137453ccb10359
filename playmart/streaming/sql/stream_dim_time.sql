-- Streaming gives the time rows of a batch load.
{{dim_time}}
