-- Streaming gives the fact rows of a batch load.
{{fact_songplays}}
