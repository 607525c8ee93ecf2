SELECT f.cab_color, (SELECT COUNT(*) FROM groups g WHERE g.cab_color = f.cab_color AND g.copies > 1) AS duplicate_groups
FROM fleets f
