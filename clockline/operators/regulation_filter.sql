-- Store rows of regulation periods.
SELECT * FROM {{:store}} u WHERE period <= 4
