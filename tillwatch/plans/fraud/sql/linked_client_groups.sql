-- uses: client_links
WITH RECURSIVE reach AS (
    SELECT client_id, client_id AS origin FROM dim_clients_hist
    UNION
    SELECT other, origin FROM reach JOIN client_links USING (client_id)
)
SELECT client_id, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY client_id
