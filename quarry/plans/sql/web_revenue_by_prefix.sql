-- Ad revenue per first 8 characters of the visitor address.
SELECT substr(sourceIP, 1, 8) AS ip_prefix, sum(adRevenue) AS total_revenue
FROM uservisits
GROUP BY substr(sourceIP, 1, 8)
