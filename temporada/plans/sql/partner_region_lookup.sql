-- Each school's region, exactly two parent links above its place.
SELECT pa.id AS partner_id, g3.name AS region
FROM partners pa
LEFT JOIN geo g1 ON pa.state_id = g1.id
LEFT JOIN geo g2 ON g1.parent_id = g2.id
LEFT JOIN geo g3 ON g2.parent_id = g3.id
