-- Rows with missing values or dangling references, per check.
SELECT 'leads_null_partner' AS check_name, count(*) AS row_count FROM leads WHERE partner_id IS NULL
UNION ALL SELECT 'leads_unknown_partner', count(*) FROM leads l WHERE partner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.id = l.partner_id)
UNION ALL SELECT 'leads_null_season', count(*) FROM leads WHERE season IS NULL
UNION ALL SELECT 'leads_unknown_stage', count(*) FROM leads l WHERE stage_id IS NULL OR NOT EXISTS (SELECT 1 FROM stages s WHERE s.id = l.stage_id)
UNION ALL SELECT 'partners_unknown_state', count(*) FROM partners p WHERE state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo g WHERE g.id = p.state_id)
UNION ALL SELECT 'partners_unknown_user', count(*) FROM partners p WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.user_id)
UNION ALL SELECT 'own_unknown_lead', count(*) FROM own_adoptions o WHERE lead_id IS NULL OR NOT EXISTS (SELECT 1 FROM leads l WHERE l.id = o.lead_id)
UNION ALL SELECT 'own_unknown_product', count(*) FROM own_adoptions o WHERE cali_product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = o.cali_product_id)
UNION ALL SELECT 'products_unknown_category', count(*) FROM products p WHERE categ_id IS NULL OR NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = p.categ_id)
UNION ALL SELECT 'competitor_null_lead', count(*) FROM competitor_adoptions WHERE lead_id IS NULL
UNION ALL SELECT 'enrollment_unknown_region', count(*) FROM enrollment e WHERE region IS NULL OR NOT EXISTS (SELECT 1 FROM geo g WHERE g.id = e.region)
UNION ALL SELECT 'own_repeated_rows', (SELECT count(*) FROM own_adoptions) - (SELECT count(*) FROM (SELECT DISTINCT lead_id, cali_product_id, quantity FROM own_adoptions))
