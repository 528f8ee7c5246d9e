-- Pearson correlation of every ordered pair of numeric columns over pairwise-complete rows.
SELECT 'senior_citizen' AS column_a, 'senior_citizen' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(senior_citizen::DOUBLE) > 0 AND var_pop(senior_citizen::DOUBLE) > 0 THEN corr(senior_citizen::DOUBLE, senior_citizen::DOUBLE) END AS correlation FROM account_db WHERE senior_citizen IS NOT NULL AND senior_citizen IS NOT NULL
UNION ALL
SELECT 'senior_citizen' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(senior_citizen::DOUBLE) > 0 AND var_pop(tenure::DOUBLE) > 0 THEN corr(senior_citizen::DOUBLE, tenure::DOUBLE) END AS correlation FROM account_db WHERE senior_citizen IS NOT NULL AND tenure IS NOT NULL
UNION ALL
SELECT 'senior_citizen' AS column_a, 'monthly_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(senior_citizen::DOUBLE) > 0 AND var_pop(monthly_charges::DOUBLE) > 0 THEN corr(senior_citizen::DOUBLE, monthly_charges::DOUBLE) END AS correlation FROM account_db WHERE senior_citizen IS NOT NULL AND monthly_charges IS NOT NULL
UNION ALL
SELECT 'senior_citizen' AS column_a, 'total_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(senior_citizen::DOUBLE) > 0 AND var_pop(total_charges::DOUBLE) > 0 THEN corr(senior_citizen::DOUBLE, total_charges::DOUBLE) END AS correlation FROM account_db WHERE senior_citizen IS NOT NULL AND total_charges IS NOT NULL
UNION ALL
SELECT 'tenure' AS column_a, 'senior_citizen' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(tenure::DOUBLE) > 0 AND var_pop(senior_citizen::DOUBLE) > 0 THEN corr(tenure::DOUBLE, senior_citizen::DOUBLE) END AS correlation FROM account_db WHERE tenure IS NOT NULL AND senior_citizen IS NOT NULL
UNION ALL
SELECT 'tenure' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(tenure::DOUBLE) > 0 AND var_pop(tenure::DOUBLE) > 0 THEN corr(tenure::DOUBLE, tenure::DOUBLE) END AS correlation FROM account_db WHERE tenure IS NOT NULL AND tenure IS NOT NULL
UNION ALL
SELECT 'tenure' AS column_a, 'monthly_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(tenure::DOUBLE) > 0 AND var_pop(monthly_charges::DOUBLE) > 0 THEN corr(tenure::DOUBLE, monthly_charges::DOUBLE) END AS correlation FROM account_db WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL
UNION ALL
SELECT 'tenure' AS column_a, 'total_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(tenure::DOUBLE) > 0 AND var_pop(total_charges::DOUBLE) > 0 THEN corr(tenure::DOUBLE, total_charges::DOUBLE) END AS correlation FROM account_db WHERE tenure IS NOT NULL AND total_charges IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_a, 'senior_citizen' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(monthly_charges::DOUBLE) > 0 AND var_pop(senior_citizen::DOUBLE) > 0 THEN corr(monthly_charges::DOUBLE, senior_citizen::DOUBLE) END AS correlation FROM account_db WHERE monthly_charges IS NOT NULL AND senior_citizen IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(monthly_charges::DOUBLE) > 0 AND var_pop(tenure::DOUBLE) > 0 THEN corr(monthly_charges::DOUBLE, tenure::DOUBLE) END AS correlation FROM account_db WHERE monthly_charges IS NOT NULL AND tenure IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_a, 'monthly_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(monthly_charges::DOUBLE) > 0 AND var_pop(monthly_charges::DOUBLE) > 0 THEN corr(monthly_charges::DOUBLE, monthly_charges::DOUBLE) END AS correlation FROM account_db WHERE monthly_charges IS NOT NULL AND monthly_charges IS NOT NULL
UNION ALL
SELECT 'monthly_charges' AS column_a, 'total_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(monthly_charges::DOUBLE) > 0 AND var_pop(total_charges::DOUBLE) > 0 THEN corr(monthly_charges::DOUBLE, total_charges::DOUBLE) END AS correlation FROM account_db WHERE monthly_charges IS NOT NULL AND total_charges IS NOT NULL
UNION ALL
SELECT 'total_charges' AS column_a, 'senior_citizen' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(total_charges::DOUBLE) > 0 AND var_pop(senior_citizen::DOUBLE) > 0 THEN corr(total_charges::DOUBLE, senior_citizen::DOUBLE) END AS correlation FROM account_db WHERE total_charges IS NOT NULL AND senior_citizen IS NOT NULL
UNION ALL
SELECT 'total_charges' AS column_a, 'tenure' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(total_charges::DOUBLE) > 0 AND var_pop(tenure::DOUBLE) > 0 THEN corr(total_charges::DOUBLE, tenure::DOUBLE) END AS correlation FROM account_db WHERE total_charges IS NOT NULL AND tenure IS NOT NULL
UNION ALL
SELECT 'total_charges' AS column_a, 'monthly_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(total_charges::DOUBLE) > 0 AND var_pop(monthly_charges::DOUBLE) > 0 THEN corr(total_charges::DOUBLE, monthly_charges::DOUBLE) END AS correlation FROM account_db WHERE total_charges IS NOT NULL AND monthly_charges IS NOT NULL
UNION ALL
SELECT 'total_charges' AS column_a, 'total_charges' AS column_b, CASE WHEN count(*) >= 2 AND var_pop(total_charges::DOUBLE) > 0 AND var_pop(total_charges::DOUBLE) > 0 THEN corr(total_charges::DOUBLE, total_charges::DOUBLE) END AS correlation FROM account_db WHERE total_charges IS NOT NULL AND total_charges IS NOT NULL
