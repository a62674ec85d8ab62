-- Billing and payroll seconds by site, campaign and team, with all subtotals.
WITH ev AS (SELECT DISTINCT * FROM clock_events)
SELECT Site_Location, Campaign_Name, Team,
       grouping(Site_Location) = 0 AS by_site, grouping(Campaign_Name) = 0 AS by_campaign, grouping(Team) = 0 AS by_team,
       CAST(sum(coalesce(std_bill_dur, 0) + coalesce(grav_bill_duration, 0)) AS BIGINT) AS bill_s,
       CAST(sum(coalesce(std_payroll_dur, 0) + coalesce(grav_payroll_dur, 0)) AS BIGINT) AS payroll_s,
       count(*) AS n_events
FROM ev GROUP BY CUBE (Site_Location, Campaign_Name, Team)
