-- Final lead counts per season and stage (what the stream converges to).
SELECT season, stage_id, count(*) AS leads FROM leads GROUP BY season, stage_id
