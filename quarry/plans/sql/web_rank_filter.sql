-- Pages ranked above 1000.
SELECT pageURL, pageRank FROM rankings WHERE pageRank > 1000
