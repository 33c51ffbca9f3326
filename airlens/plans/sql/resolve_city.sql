-- The city of each request by the first matching of six rules; DuckDB form.
WITH req AS ({{normalize_request_keys}}),
m AS ({{station_city_map}}),
k AS ({{known_cities}}),
live AS (SELECT request_id, name, state FROM req WHERE name <> ''),
cand AS (
    SELECT r.request_id, m.city, 1 AS tier, 0 AS k0, m.station AS k1, m.state AS k2
    FROM live r JOIN m ON r.name = m.station AND r.state = m.state
    UNION ALL
    SELECT r.request_id, m.city, 2, 0, m.station, m.state
    FROM live r JOIN m ON lower(r.name) = lower(m.station) AND lower(r.state) = lower(m.state)
    UNION ALL
    SELECT r.request_id, m.city, 3, 0, m.station, m.state FROM live r JOIN m ON lower(r.name) = lower(m.station)
    UNION ALL
    SELECT r.request_id, k.city, 4, 0, '', '' FROM live r
    JOIN k ON regexp_replace(list_filter(list_transform(list_filter(string_split(r.name, '-')[:-2], lambda p: contains(p, ',')),
        lambda p: string_split(p, ',')[-1]), lambda t: t <> '')[1], '^\s+|\s+$', '', 'g') = k.city
    UNION ALL
    SELECT p.request_id, k.city, 5, p.pos, '', '' FROM (
        SELECT request_id, unnest(range(len(parts))) AS pos, regexp_replace(unnest(parts), '^\s+|\s+$', '', 'g') AS piece
        FROM (SELECT request_id, flatten(list_transform(string_split(name, ','), lambda p: string_split_regex(p, '\s-\s'))) AS parts FROM live)) p
    JOIN k ON p.piece = k.city
    UNION ALL
    SELECT r.request_id, k.city, 6, 0, '', '' FROM live r JOIN k ON r.name = k.city
),
best AS (
    SELECT request_id, city, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY tier, k0, k1, k2) AS rn FROM cand)
    WHERE rn = 1
)
SELECT req.request_id, best.city, CAST(best.tier AS INTEGER) AS tier FROM req LEFT JOIN best USING (request_id)
