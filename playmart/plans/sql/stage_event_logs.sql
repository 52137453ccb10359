-- The log lines that load, as typed events.
SELECT
    v['artist'] AS artist,
    v['auth'] AS auth,
    v['firstname'] AS firstname,
    v['gender'] AS gender,
    try_cast(v['iteminsession'] AS SMALLINT) AS iteminsession,
    v['lastname'] AS lastname,
    try_cast(v['length'] AS DOUBLE) AS length,
    v['level'] AS level,
    v['location'] AS location,
    v['method'] AS method,
    v['page'] AS page,
    try_cast(v['registration'] AS DOUBLE) AS registration,
    try_cast(v['sessionid'] AS BIGINT) AS sessionid,
    v['song'] AS song,
    try_cast(v['status'] AS SMALLINT) AS status,
    try_cast(v['ts'] AS BIGINT) AS ts,
    v['useragent'] AS useragent,
    try_cast(v['userid'] AS BIGINT) AS userid
FROM ({{loadable_records}})
WHERE source = 'logs'
