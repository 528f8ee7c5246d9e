-- Count, mean, sample deviation, extremes and interpolated quartiles per numeric column.
SELECT 'senior_citizen' AS column_name, count(senior_citizen) AS count, avg(senior_citizen::DOUBLE) AS mean, stddev_samp(senior_citizen::DOUBLE) AS stddev, min(senior_citizen)::DOUBLE AS min, quantile_cont(senior_citizen::DOUBLE, 0.25) AS q25, quantile_cont(senior_citizen::DOUBLE, 0.5) AS q50, quantile_cont(senior_citizen::DOUBLE, 0.75) AS q75, max(senior_citizen)::DOUBLE AS max FROM account_db
UNION ALL
SELECT 'tenure' AS column_name, count(tenure) AS count, avg(tenure::DOUBLE) AS mean, stddev_samp(tenure::DOUBLE) AS stddev, min(tenure)::DOUBLE AS min, quantile_cont(tenure::DOUBLE, 0.25) AS q25, quantile_cont(tenure::DOUBLE, 0.5) AS q50, quantile_cont(tenure::DOUBLE, 0.75) AS q75, max(tenure)::DOUBLE AS max FROM account_db
UNION ALL
SELECT 'monthly_charges' AS column_name, count(monthly_charges) AS count, avg(monthly_charges::DOUBLE) AS mean, stddev_samp(monthly_charges::DOUBLE) AS stddev, min(monthly_charges)::DOUBLE AS min, quantile_cont(monthly_charges::DOUBLE, 0.25) AS q25, quantile_cont(monthly_charges::DOUBLE, 0.5) AS q50, quantile_cont(monthly_charges::DOUBLE, 0.75) AS q75, max(monthly_charges)::DOUBLE AS max FROM account_db
UNION ALL
SELECT 'total_charges' AS column_name, count(total_charges) AS count, avg(total_charges::DOUBLE) AS mean, stddev_samp(total_charges::DOUBLE) AS stddev, min(total_charges)::DOUBLE AS min, quantile_cont(total_charges::DOUBLE, 0.25) AS q25, quantile_cont(total_charges::DOUBLE, 0.5) AS q50, quantile_cont(total_charges::DOUBLE, 0.75) AS q75, max(total_charges)::DOUBLE AS max FROM account_db
