-- Visitor with the most ad revenue strictly between 1980-01-01 and 1980-04-01.
SELECT sourceIP, sum(adRevenue) AS total_revenue, avg(pageRank) AS avg_page_rank
FROM rankings, uservisits
WHERE destURL = pageURL AND visitDate > DATE '1980-01-01' AND visitDate < DATE '1980-04-01'
GROUP BY sourceIP
ORDER BY total_revenue DESC NULLS LAST, sourceIP
LIMIT 1
