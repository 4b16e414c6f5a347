WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS identifier FROM dim_clients_hist
    UNION
    SELECT client_id, 'phone', phone FROM dim_clients_hist
), linking AS (
    SELECT * FROM held WHERE identifier <> '' QUALIFY count(*) OVER (PARTITION BY kind, identifier) <= 20
)
SELECT DISTINCT a.client_id, b.client_id AS other FROM linking a JOIN linking b USING (kind, identifier)
