-- Leads of any season in a tracked stage.
SELECT id, partner_id, season, stage_id FROM leads WHERE stage_id IN (4, 5, 3, 15)
