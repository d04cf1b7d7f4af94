WITH RECURSIVE live AS (
  SELECT * FROM connections WHERE tombstone IS NOT TRUE
), ends AS (
  SELECT id, unnest(list_distinct([source_id, destination_id])) AS actor FROM live
), links AS (
  SELECT source_id AS actor, destination_id AS neighbour FROM live
  UNION SELECT destination_id, source_id FROM live
), reach (actor, id) AS (
  SELECT actor, min(id) FROM ends GROUP BY actor
  UNION
  SELECT neighbour, id FROM reach JOIN links USING (actor) WHERE neighbour IS NOT NULL
), actor_groups AS (
  SELECT actor, min(id) AS group_id FROM reach GROUP BY actor
), members AS (
  SELECT id AS connection_id, coalesce(group_id, id) AS group_id
  FROM live LEFT JOIN actor_groups ON actor = coalesce(source_id, destination_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_connections,
  (SELECT count(*) FROM actor_groups WHERE group_id = members.group_id) AS group_actors
FROM members
