-- Year, month and day of each line's ship date.
SELECT l_orderkey, l_linenumber, year(l_shipdate) AS y, month(l_shipdate) AS m, day(l_shipdate) AS d FROM lineitem
