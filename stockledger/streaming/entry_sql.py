"""What the entry streams lead to, as plain SQL over the whole table."""

ENTRY_LATENESS = """
SELECT CAST(date_trunc('week', entered_at) AS DATE) AS week, lower(trim(entered_by)) AS entered_by, count(*) AS entries, count(*) - count(time) AS undated,
    avg(date_diff('second', time, entered_at)) AS mean_delay, max(date_diff('second', time, entered_at)) AS max_delay,
    count(*) FILTER (date_trunc('month', time) < date_trunc('month', entered_at)) AS past_month
FROM movement_entries WHERE entered_at IS NOT NULL GROUP BY ALL
"""

IDLE_ITEMS = """
WITH entries AS (
    SELECT DISTINCT inventory_id, entered_at FROM movement_entries WHERE inventory_id IS NOT NULL AND entered_at IS NOT NULL
), following AS (
    SELECT *, CAST(entered_at AS DATE) + 32 AS notice_date, lead(entered_at) OVER (PARTITION BY inventory_id ORDER BY entered_at) AS resumed_at FROM entries
)
SELECT inventory_id, entered_at AS last_entered, notice_date, resumed_at
FROM following WHERE (resumed_at IS NULL OR resumed_at >= notice_date) AND notice_date <= (SELECT max(CAST(entered_at AS DATE)) FROM entries)
"""
