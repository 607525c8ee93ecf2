SELECT * FROM clean
WHERE cab_color = 'yellow' AND pickup_datetime >= TIMESTAMP '2020-04-01' AND pickup_datetime < TIMESTAMP '2020-05-01'
