SELECT f.cab_color,
  COALESCE((SELECT COUNT(*) FROM raw r WHERE r.cab_color = f.cab_color), 0) AS raw_rows,
  COALESCE((SELECT COUNT(*) FROM groups g WHERE g.cab_color = f.cab_color), 0) AS distinct_rows,
  COALESCE((SELECT COUNT(*) FROM clean c WHERE c.cab_color = f.cab_color), 0) AS clean_rows,
  COALESCE((SELECT COUNT(*) FROM enriched e WHERE e.cab_color = f.cab_color), 0) AS enriched_rows,
  (SELECT COUNT(*) FROM emission_factors) AS lookup_rows
FROM fleets f
