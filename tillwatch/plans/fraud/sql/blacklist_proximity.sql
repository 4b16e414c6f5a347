-- uses: client_links, linked_client_groups
WITH RECURSIVE walks AS (
    SELECT client_id, 0 AS hops, client_id AS origin FROM dim_clients_hist SEMI JOIN fact_blacklist USING (passport_num)
    UNION
    SELECT other, hops + 1, origin
    FROM walks JOIN client_links USING (client_id) JOIN linked_client_groups USING (client_id)
    WHERE hops < group_size
)
SELECT client_id, hops, origin AS nearest_listed FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1
