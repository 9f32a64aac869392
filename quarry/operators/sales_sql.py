"""Reference SQL (DuckDB dialect) for the sales operators, over the ``game_sales`` view."""

_COUNTED = """
counted AS (
  SELECT Publisher, TRY_CAST(Year AS INTEGER) AS Year,
         CAST(EU_Sales AS DECIMAL(18,2)) AS eu, CAST(Global_Sales AS DECIMAL(18,2)) AS gl
  FROM game_sales
  WHERE regexp_full_match(Year, '[0-9]+') AND TRY_CAST(Year AS INTEGER) BETWEEN 2000 AND 2009
)"""

SALES_TYPED_SCAN_SQL = """
SELECT Rank, Name, Platform,
  CASE WHEN regexp_full_match(Year, '[0-9]+') THEN TRY_CAST(Year AS INTEGER) END AS Year,
  Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
FROM game_sales
"""

SALES_BY_PUBLISHER_SQL = f"""
WITH {_COUNTED}
SELECT Publisher, CAST(sum(eu) AS DOUBLE) AS EU_sales, CAST(sum(gl) AS DOUBLE) AS Global_sales
FROM counted GROUP BY Publisher
"""

SALES_TOP_PUBLISHER_SQL = f"""
WITH {_COUNTED},
totals AS (SELECT Publisher, sum(eu) AS eu FROM counted GROUP BY Publisher)
SELECT Publisher FROM totals WHERE eu IS NOT NULL
ORDER BY eu DESC, Publisher ASC NULLS FIRST LIMIT 1
"""

SALES_TOP_PUBLISHER_YEARLY_SQL = f"""
WITH {_COUNTED},
totals AS (SELECT Publisher, sum(eu) AS eu FROM counted GROUP BY Publisher),
top AS (SELECT Publisher FROM totals WHERE eu IS NOT NULL
        ORDER BY eu DESC, Publisher ASC NULLS FIRST LIMIT 1)
SELECT Year, CAST(round(sum(eu), 2) AS DOUBLE) AS EU_sales, CAST(round(sum(gl), 2) AS DOUBLE) AS Global_sales
FROM counted WHERE Publisher = (SELECT Publisher FROM top)
GROUP BY Year
"""

EU_PUBLISHER_REPORT_SQL = f"""
WITH {_COUNTED},
totals AS (SELECT Publisher, sum(eu) AS eu FROM counted GROUP BY Publisher),
top AS (SELECT Publisher FROM totals WHERE eu IS NOT NULL
        ORDER BY eu DESC, Publisher ASC NULLS FIRST LIMIT 1)
SELECT Publisher, Year, CAST(round(sum(eu), 2) AS DOUBLE) AS EU_sales, CAST(round(sum(gl), 2) AS DOUBLE) AS Global_sales
FROM counted WHERE Publisher = (SELECT Publisher FROM top)
GROUP BY Publisher, Year
"""

SALES_BY_PUBLISHER_YEAR_SQL = f"""
WITH {_COUNTED}
SELECT Publisher, Year, CAST(round(sum(eu), 2) AS DOUBLE) AS EU_sales,
       CAST(round(sum(gl), 2) AS DOUBLE) AS Global_sales, CAST(count(*) AS BIGINT) AS n_rows
FROM counted GROUP BY Publisher, Year
"""

SALES_MARKET_REPORT_SQL = """
SELECT Platform, Genre, TRY_CAST(Year AS INTEGER) AS Year, count(*) AS records,
       CAST(sum(CAST(NA_Sales AS DECIMAL(18,2))) AS DOUBLE) AS NA_sales,
       CAST(sum(CAST(EU_Sales AS DECIMAL(18,2))) AS DOUBLE) AS EU_sales,
       CAST(sum(CAST(JP_Sales AS DECIMAL(18,2))) AS DOUBLE) AS JP_sales,
       CAST(sum(CAST(Other_Sales AS DECIMAL(18,2))) AS DOUBLE) AS Other_sales,
       CAST(sum(CAST(Global_Sales AS DECIMAL(18,2))) AS DOUBLE) AS Global_sales
FROM game_sales
WHERE regexp_full_match(Year, '[0-9]+') AND TRY_CAST(Year AS INTEGER) BETWEEN 2000 AND 2009
GROUP BY CUBE (Platform, Genre, TRY_CAST(Year AS INTEGER))
"""
