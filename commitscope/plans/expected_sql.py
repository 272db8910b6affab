"""DuckDB SQL that states what each job returns, used to test the Spark jobs.

Each statement runs over views named after the input tables (``commit_lines``,
``repo_languages``, ``langs`` ...).  The SQL is written independently of the
Spark formulation: the dominant language ranks flattened entries, latest rows
use ``NOT EXISTS``, shares join month totals instead of using windows.
Jobs whose output holds freely assigned ids, or whose result is approximate or
not fixed, have no statement here; their tests check properties instead.
"""

from __future__ import annotations

# The ten languages of the commit-share reports and the nine of the selected
# last-commit report, as SQL lists.
REPORT_LANGUAGES_SQL = "('C', 'C++', 'C#', 'PHP', 'Python', 'Java', 'JavaScript', 'R', 'Rust', 'Perl')"
SELECTED_LANGUAGES_SQL = "('C', 'C++', 'C#', 'Java', 'JavaScript', 'Python', 'Perl', 'PHP', 'Go')"

# Every commit line with its parse: repository, seconds, reason.
PARSED_COMMITS_CTE = r"""
lines_json AS (
    SELECT shard, line_no, value, TRY(json(value)) AS j FROM commit_lines
),
line_fields AS (
    SELECT shard, line_no, j,
        coalesce(json_type(j) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(j, '$.repo_name') = 'ARRAY'
                  AND json_type(j, '$.repo_name[0]') = 'VARCHAR'
                  AND json_extract_string(j, '$.repo_name[0]') <> ''
             THEN json_extract_string(j, '$.repo_name[0]') END AS first_name,
        CASE
            WHEN json_type(j, '$.committer.date') = 'OBJECT'
                 AND json_type(j, '$.committer.date.seconds') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.committer.date.seconds') AS BIGINT)
            WHEN json_type(j, '$.committer.date') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.committer.date'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
            THEN CAST(epoch(TRY_STRPTIME(json_extract_string(j, '$.committer.date'),
                                         '%Y-%m-%d %H:%M:%S UTC')) AS BIGINT)
        END AS raw_seconds,
        json_extract_string(j, '$.commit') AS commit_id
    FROM lines_json
),
parsed_commits AS (
    SELECT shard, line_no,
        CASE WHEN is_object THEN commit_id END AS commit_id,
        CASE WHEN is_object THEN first_name END AS repo_name,
        CASE WHEN is_object AND raw_seconds BETWEEN -62135596800 AND 253402300799
             THEN raw_seconds END AS seconds,
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN first_name IS NULL THEN 'no_repo'
             WHEN raw_seconds IS NULL OR raw_seconds NOT BETWEEN -62135596800 AND 253402300799
             THEN 'no_time' END AS reason
    FROM line_fields
),
parsed_times AS (
    SELECT *, make_timestamp(seconds * 1000000) AS ts FROM parsed_commits
),
accepted AS (
    SELECT shard, line_no, commit_id, repo_name, seconds, ts, CAST(ts AS DATE) AS date
    FROM parsed_times WHERE reason IS NULL
)"""

# One row per language record with a record id, its entries flattened.
LANGUAGE_ENTRIES_CTE = r"""
records AS (
    SELECT row_number() OVER () AS rec_id, repo_name, language FROM repo_languages
),
entry_positions AS (
    SELECT rec_id, repo_name, language, unnest(range(1, len(language) + 1)) AS pos FROM records
),
entries AS (
    SELECT rec_id, repo_name, pos, language[pos].name AS name,
           TRY_CAST(language[pos].bytes AS BIGINT) AS size
    FROM entry_positions
)"""

DOMINANT_CTE = LANGUAGE_ENTRIES_CTE + r""",
ranked_entries AS (
    SELECT rec_id, name, size,
           row_number() OVER (PARTITION BY rec_id ORDER BY size DESC, pos) AS rn
    FROM entries WHERE size IS NOT NULL
),
dominant AS (
    SELECT r.repo_name,
           CASE WHEN k.rec_id IS NULL THEN 'no_lang' ELSE k.name END AS lang,
           CASE WHEN k.rec_id IS NULL THEN CAST(0 AS BIGINT) ELSE k.size END AS bytes
    FROM records r LEFT JOIN ranked_entries k ON k.rec_id = r.rec_id AND k.rn = 1
)"""

FIRST_CTE = r"""
first_lang AS (
    SELECT repo_name,
           CASE WHEN coalesce(len(language), 0) = 0 THEN 'no_lang' ELSE language[1].name END AS lang,
           CASE WHEN coalesce(len(language), 0) = 0 THEN CAST(0 AS BIGINT)
                ELSE TRY_CAST(language[1].bytes AS BIGINT) END AS bytes
    FROM repo_languages
)"""


def _share_report(rows_cte: str) -> str:
    """Share SQL over a CTE ``share_rows(date, lang, bytes)`` of one row per counted commit."""
    return rows_cte + r""",
per_lang AS (
    SELECT date, lang, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS per_lang
    FROM share_rows GROUP BY date, lang
),
month_totals AS (
    SELECT date, CAST(sum(per_lang) AS BIGINT) AS total FROM per_lang GROUP BY date
)
SELECT p.date, p.lang, p.bytes, p.per_lang, t.total,
       (CAST(p.per_lang AS DOUBLE) / CAST(t.total AS DOUBLE)) * 100 AS percents
FROM per_lang p JOIN month_totals t ON p.date = t.date"""


MONTHLY_SHARE_ROWS = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + f""",
share_rows AS (
    SELECT CAST(date_trunc('month', a.date) AS DATE) AS date, d.lang, d.bytes
    FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
    WHERE d.lang IN {REPORT_LANGUAGES_SQL}
)"""

MONTHLY_LANGUAGE_SHARE_SQL = _share_report(MONTHLY_SHARE_ROWS)

MONTHLY_FIRST_LANGUAGE_SHARE_SQL = _share_report(
    "WITH " + PARSED_COMMITS_CTE + "," + FIRST_CTE + f""",
share_rows AS (
    SELECT CAST(date_trunc('month', a.date) AS DATE) AS date, f.lang, f.bytes
    FROM accepted a JOIN first_lang f ON a.repo_name = f.repo_name
    WHERE f.lang IN {REPORT_LANGUAGES_SQL}
)"""
)

MONTHLY_SHARE_ALL_LANGUAGES_SQL = _share_report(
    "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """,
share_rows AS (
    SELECT CAST(date_trunc('month', a.date) AS DATE) AS date, d.lang, d.bytes
    FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
)"""
)

EPOCH_PAIRS_CTE = r"""
epoch_fields AS (
    SELECT string_split(translate(value, '()', ''), ',') AS f FROM epoch_lines
),
epoch_parsed AS (
    SELECT CASE WHEN f[1] <> '' THEN f[1] END AS repo_name,
           CASE WHEN TRY_CAST(f[2] AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN TRY_CAST(f[2] AS BIGINT) END AS seconds
    FROM epoch_fields
),
epoch_accepted AS (
    SELECT repo_name, make_timestamp(seconds * 1000000) AS ts,
           CAST(make_timestamp(seconds * 1000000) AS DATE) AS date
    FROM epoch_parsed WHERE repo_name IS NOT NULL AND seconds IS NOT NULL
)"""

MONTHLY_SHARE_FROM_EPOCH_LINES_SQL = _share_report(
    "WITH " + EPOCH_PAIRS_CTE + "," + DOMINANT_CTE + f""",
share_rows AS (
    SELECT CAST(date_trunc('month', a.date) AS DATE) AS date, d.lang, d.bytes
    FROM epoch_accepted a JOIN dominant d ON a.repo_name = d.repo_name
    WHERE d.lang IN {REPORT_LANGUAGES_SQL}
)"""
)

LAST_COMMIT_SHARE_ROWS = "WITH " + PARSED_COMMITS_CTE + "," + FIRST_CTE + """,
latest AS (
    SELECT repo_name, max(ts) AS ts FROM accepted GROUP BY repo_name
),
share_rows AS (
    SELECT CAST(date_trunc('month', l.ts) AS DATE) AS date, f.lang, f.bytes
    FROM latest l JOIN first_lang f ON l.repo_name = f.repo_name
)"""

LAST_COMMIT_LANGUAGE_SHARE_SQL = _share_report(LAST_COMMIT_SHARE_ROWS)

SELECTED_LANGUAGE_SHARE_SQL = LAST_COMMIT_SHARE_ROWS + f""",
per_lang AS (
    SELECT date, lang, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS per_lang
    FROM share_rows GROUP BY date, lang
),
kept AS (SELECT * FROM per_lang WHERE lang IN {SELECTED_LANGUAGES_SQL}),
kept_totals AS (SELECT date, CAST(sum(per_lang) AS BIGINT) AS total FROM kept GROUP BY date)
SELECT k.date, k.lang, k.bytes, k.per_lang, t.total,
       (CAST(k.per_lang AS DOUBLE) / CAST(t.total AS DOUBLE)) * 100 AS percent
FROM kept k JOIN kept_totals t ON k.date = t.date"""

PREVIEW_MONTHLY_SHARE_SQL = (
    "SELECT * FROM (" + MONTHLY_LANGUAGE_SHARE_SQL + ") ORDER BY date, lang LIMIT 20"
)

MONTHLY_LANGUAGE_RANK_SQL = (
    "WITH report AS (" + MONTHLY_SHARE_ALL_LANGUAGES_SQL + ")\n"
    "SELECT a.date, a.lang, a.per_lang,\n"
    "       CAST(1 + (SELECT count(*) FROM report b WHERE b.date = a.date AND b.per_lang > a.per_lang)"
    " AS INTEGER) AS rank\n"
    "FROM report a"
)

SHARE_CHANGE_MONTH_OVER_MONTH_SQL = (
    "WITH report AS (" + MONTHLY_LANGUAGE_SHARE_SQL + ")\n"
    "SELECT a.date, a.lang, a.percents, b.percents AS prev_percents,\n"
    "       a.percents - b.percents AS change\n"
    "FROM report a LEFT JOIN report b\n"
    "  ON b.lang = a.lang AND b.date = CAST(a.date - INTERVAL 1 MONTH AS DATE)"
)

LANGUAGE_SHARE_TREND_SQL = (
    "WITH report AS (" + MONTHLY_LANGUAGE_SHARE_SQL + ")\n"
    "SELECT lang, CAST(count(*) AS BIGINT) AS months, min(date) AS first_date, max(date) AS last_date,\n"
    "       CASE WHEN count(*) >= 2 THEN regr_slope(percents,"
    " CAST(12 * year(date) + month(date) AS DOUBLE)) END AS slope\n"
    "FROM report GROUP BY lang"
)

DAILY_LANGUAGE_ACTIVITY_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """
SELECT d.lang, a.date, CAST(sum(d.bytes) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS per_lang
FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
GROUP BY d.lang, a.date"""

MONTHLY_COMMIT_TOTALS_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + f"""
SELECT CAST(year(a.date) AS INTEGER) AS year, CAST(month(a.date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS total
FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
WHERE d.lang IN {REPORT_LANGUAGES_SQL}
GROUP BY 1, 2 ORDER BY 1, 2"""

LANGUAGE_LIFETIME_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """,
months AS (
    SELECT a.repo_name, d.lang, CAST(date_trunc('month', a.date) AS DATE) AS date
    FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
),
sizes AS (SELECT date, count(*) AS n, year(date) * 12 + month(date) AS m FROM months GROUP BY date),
runs AS (SELECT *, m - row_number() OVER (ORDER BY m) AS run FROM sizes),
main_run AS (SELECT run FROM runs GROUP BY run ORDER BY sum(n) DESC, run LIMIT 1),
main_months AS (SELECT date, m FROM runs WHERE run = (SELECT run FROM main_run)),
lives AS (
    SELECT repo_name, lang, min(date) AS start_date, min(m) AS first_m, max(m) AS last_m
    FROM months JOIN main_months USING (date) GROUP BY repo_name, lang
),
ages AS (SELECT m - (SELECT min(m) FROM main_months) AS age FROM main_months)
SELECT start_date, lang, CAST(age AS INTEGER) AS age, count(*) AS started, count(*) FILTER (last_m - first_m >= age) AS alive,
       100.0 * count(*) FILTER (last_m - first_m >= age) / count(*) AS percents
FROM lives JOIN ages ON first_m + age <= (SELECT max(m) FROM main_months)
GROUP BY start_date, lang, age"""

DEVELOPER_LANGUAGE_MOVES_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """,
authors AS (
    SELECT DISTINCT shard, line_no,
           translate(json_extract_string(j, '$.author.email'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author
    FROM line_fields WHERE json_type(j, '$.author.email') = 'VARCHAR' AND json_extract_string(j, '$.author.email') <> ''
),
yearly AS (
    SELECT author, year(a.date) AS year, lang, count(*) AS n
    FROM accepted a JOIN authors USING (shard, line_no) JOIN dominant d ON a.repo_name = d.repo_name
    WHERE lang <> 'no_lang' GROUP BY ALL
),
main AS (
    SELECT author, year, lang FROM yearly QUALIFY row_number() OVER (PARTITION BY author, year ORDER BY n DESC, lang) = 1
),
moves AS (
    SELECT b.year, a.lang AS from_lang, b.lang AS to_lang, count(*) AS developers
    FROM main a JOIN main b ON a.author = b.author AND b.year = a.year + 1 GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, from_lang, to_lang, developers,
       100.0 * developers / sum(developers) OVER (PARTITION BY year, from_lang) AS percents
FROM moves"""

REPOSITORY_FAMILIES_SQL = "WITH RECURSIVE " + PARSED_COMMITS_CTE + """,
named AS (
    SELECT DISTINCT first_name AS a, unnest(CAST(json_extract(j, '$.repo_name[*]') AS JSON[])) AS b
    FROM line_fields WHERE is_object AND first_name IS NOT NULL AND raw_seconds BETWEEN -62135596800 AND 253402300799
),
links AS (
    SELECT a, json_extract_string(b, '$') AS b FROM named WHERE json_type(b) = 'VARCHAR' AND json_extract_string(b, '$') <> ''
),
both_ways AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT a AS repo_name, a AS member FROM both_ways
    UNION
    SELECT r.repo_name, l.b FROM reach r JOIN both_ways l ON l.a = r.member
)
SELECT repo_name, min(member) AS family, count(*) AS repos FROM reach GROUP BY repo_name"""

LAST_COMMIT_HISTORY_CTE = """
ended AS (SELECT id, min(seq) AS seq FROM row_edits WHERE op = 'delete' GROUP BY id),
changes AS (
    SELECT e.* FROM row_edits e JOIN last_commit USING (id) LEFT JOIN ended d ON d.id = e.id
    WHERE e.op IN ('update', 'delete') AND (d.seq IS NULL OR e.seq <= d.seq)
),
started AS (
    SELECT id, repo_name, date, NULL AS valid_from FROM last_commit
    UNION ALL
    SELECT id, repo_name, date, seq FROM changes WHERE op = 'update'
)"""

# Rows without ids, since those of inserted rows are free.
LAST_COMMIT_HISTORY_ROWS_SQL = "WITH " + LAST_COMMIT_HISTORY_CTE + """
SELECT repo_name, date, valid_from,
       (SELECT min(seq) FROM changes c WHERE c.id = s.id AND c.seq > coalesce(s.valid_from, -1)) AS valid_to
FROM started s
UNION ALL
SELECT repo_name, date, seq, NULL FROM row_edits WHERE op = 'insert'"""

LANGUAGE_WORKING_TIME_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """,
known AS (
    SELECT repo_name, arg_min(lang, (-bytes, lang)) AS lang FROM dominant WHERE lang <> 'no_lang' GROUP BY repo_name
),
moments AS (
    SELECT DISTINCT a.repo_name, a.seconds,
           translate(json_extract_string(j, '$.committer.email'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS developer
    FROM accepted a JOIN line_fields f ON f.shard = a.shard AND f.line_no = a.line_no AND f.first_name = a.repo_name
    WHERE json_type(j, '$.committer.email') = 'VARCHAR' AND json_extract_string(j, '$.committer.email') <> ''
),
times AS (SELECT developer, seconds, count(*) AS repos FROM moments GROUP BY ALL),
gaps AS (
    SELECT *, least(7200, coalesce(seconds - lag(seconds) OVER (PARTITION BY developer ORDER BY seconds), 7200)) AS worked FROM times
),
worked AS (
    SELECT CAST(date_trunc('month', make_timestamp(seconds * 1000000)) AS DATE) AS date, lang, developer, worked / repos / 3600 AS hours
    FROM moments JOIN gaps USING (developer, seconds) LEFT JOIN known USING (repo_name)
),
totals AS (SELECT date, sum(hours) AS total FROM worked GROUP BY date)
SELECT date, lang, sum(hours) AS hours, count(DISTINCT developer) AS developers, 100 * sum(hours) / any_value(total) AS percents
FROM worked JOIN totals USING (date) GROUP BY date, lang"""

LANGUAGES_USED_TOGETHER_SQL = """WITH used AS (
    SELECT DISTINCT repo_name, e.name AS lang FROM (SELECT repo_name, unnest(language) AS e FROM repo_languages) WHERE e.name <> ''
),
everyone AS (SELECT count(DISTINCT repo_name) AS n FROM used),
single AS (SELECT lang, count(*) / (SELECT n FROM everyone) AS share FROM used GROUP BY lang),
sets AS (
    SELECT a.lang AS lang_1, b.lang AS lang_2, NULL AS lang_3 FROM used a JOIN used b ON a.repo_name = b.repo_name AND a.lang < b.lang
    UNION ALL
    SELECT a.lang, b.lang, c.lang FROM used a JOIN used b ON a.repo_name = b.repo_name AND a.lang < b.lang
    JOIN used c ON b.repo_name = c.repo_name AND b.lang < c.lang
),
counts AS (SELECT lang_1, lang_2, lang_3, count(*) AS repos FROM sets GROUP BY ALL)
SELECT lang_1, lang_2, lang_3, repos, 100 * repos / n AS percents,
       repos / n / (x.share * y.share * coalesce(z.share, 1)) AS lift
FROM counts CROSS JOIN everyone JOIN single x ON x.lang = lang_1 JOIN single y ON y.lang = lang_2 LEFT JOIN single z ON z.lang = lang_3
WHERE repos * 100 >= n"""

TRENDING_TERMS_SQL = "WITH " + PARSED_COMMITS_CTE + r""",
messages AS (
    SELECT a.repo_name, CAST(date_trunc('month', a.date) AS DATE) AS date, year(a.date) * 12 + month(a.date) AS m,
           CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message
    FROM accepted a JOIN (SELECT DISTINCT shard, line_no, first_name, CAST(j AS VARCHAR) AS text, j FROM line_fields) f
      ON f.shard = a.shard AND f.line_no = a.line_no AND f.first_name = a.repo_name
),
sizes AS (SELECT m, date, count(*) AS n, count(DISTINCT repo_name) AS active FROM messages GROUP BY ALL),
runs AS (SELECT *, m - row_number() OVER (ORDER BY m) AS run FROM sizes),
main_run AS (SELECT run FROM runs GROUP BY run ORDER BY sum(n) DESC, run LIMIT 1),
months AS (SELECT m, date, active FROM runs WHERE run = (SELECT run FROM main_run)),
words AS (
    SELECT DISTINCT m, repo_name,
           unnest(regexp_extract_all(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{M}\p{Nd}+#]+')) AS term
    FROM messages
),
used AS (SELECT m, term, count(*) AS repos FROM words JOIN months USING (m) WHERE regexp_matches(term, '\p{L}') GROUP BY m, term),
compared AS (
    SELECT x.date, u.term, u.repos, x.active,
           coalesce((SELECT sum(b.repos) FROM used b WHERE b.term = u.term AND b.m BETWEEN u.m - 12 AND u.m - 1), 0) AS before,
           (SELECT sum(active) FROM months b WHERE b.m BETWEEN u.m - 12 AND u.m - 1) AS active_before
    FROM used u JOIN months x USING (m)
)
SELECT date, term, repos, 100 * repos / active AS percents, CAST(100 * before / active_before AS DOUBLE) AS before_percents,
       CASE WHEN before > 0 THEN repos / active / (before / active_before) END AS growth
FROM compared WHERE repos * 1000 >= active AND repos * active_before > before * active
QUALIFY row_number() OVER (PARTITION BY date ORDER BY CASE WHEN before > 0 THEN repos / before END DESC NULLS FIRST, repos DESC, term) <= 20"""

INPUT_RECORD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS records, count(*) FILTER ({' AND '.join(f'{c} IS NOT NULL' for c in columns)}) AS complete FROM {name}"
    for name, columns in {
        "commit_lines": ("shard", "line_no"), "repo_languages": ("repo_name", "language"),
        "file_listing": ("repo_name", "ref", "path", "mode", "id"), "epoch_lines": ("path", "value"), "day_lines": ("path", "value"),
        "langs": ("id", "repo_name", "lang", "bytes"), "last_commit": ("id", "repo_name", "date"),
        "row_edits": ("seq", "op", "id", "repo_name", "date"),
    }.items()
)

COMMITS_WITH_LANGUAGE_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """
SELECT a.shard, a.line_no, a.repo_name, a.date, d.lang, d.bytes
FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name"""

INGEST_COMMITS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT shard, line_no, repo_name, ts, reason FROM parsed_times"""

EXTRACT_COMMITS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT shard, line_no, repo_name, ts, date FROM accepted"""

SHARD_LINE_COUNTS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT shard, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM parsed_commits GROUP BY shard"""

REPO_DAILY_COMMITS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT repo_name, date, CAST(count(*) AS BIGINT) AS commits FROM accepted GROUP BY repo_name, date"""

LAST_COMMIT_PER_REPO_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT repo_name, max(ts) AS ts, CAST(max(ts) AS DATE) AS date FROM accepted GROUP BY repo_name"""

REPO_ACTIVITY_SUMMARY_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT repo_name, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days
FROM accepted GROUP BY repo_name"""

UNMATCHED_COMMIT_REPOS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT repo_name, CAST(count(*) AS BIGINT) AS commits FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM repo_languages r WHERE r.repo_name = a.repo_name)
GROUP BY repo_name"""

FOLD_DAILY_BATCHES_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + f"""
SELECT d.lang, a.date, CAST(sum(d.bytes) AS BIGINT) AS bytes, CAST(count(*) AS BIGINT) AS per_lang
FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
WHERE d.lang IN {REPORT_LANGUAGES_SQL}
GROUP BY d.lang, a.date"""

READ_SHARD_RANGE_SQL = "SELECT shard, line_no, value FROM commit_lines"

WRITE_EPOCH_PAIRS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT '(' || repo_name || ',' || CAST(seconds AS VARCHAR) || ')' AS value FROM accepted"""

WRITE_DATED_PAIRS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT '(' || repo_name || ',' || strftime(date, '%m-%d-%Y') || ')' AS value FROM accepted"""

READ_EPOCH_PAIRS_SQL = "WITH " + EPOCH_PAIRS_CTE + """
SELECT repo_name, ts FROM epoch_accepted"""

READ_DATED_PAIRS_SQL = r"""
WITH day_fields AS (
    SELECT string_split(translate(value, '()', ''), ',') AS f FROM day_lines
)
SELECT f[1] AS repo_name,
       CAST(TRY_STRPTIME(f[2], '%m-%d-%Y') AS DATE) AS date
FROM day_fields
WHERE f[1] <> '' AND regexp_full_match(f[2], '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
  AND TRY_STRPTIME(f[2], '%m-%d-%Y') IS NOT NULL"""

DOMINANT_LANGUAGE_SQL = "WITH " + DOMINANT_CTE + "\nSELECT repo_name, lang, bytes FROM dominant"

FIRST_LANGUAGE_SQL = "WITH " + FIRST_CTE + "\nSELECT repo_name, lang, bytes FROM first_lang"

LANGUAGE_SHORT_NAMES_SQL = "WITH " + FIRST_CTE + """
SELECT repo_name, CASE WHEN strpos(lang, ' ') > 0 THEN substr(lang, 1, strpos(lang, ' ') - 1)
                       ELSE lang END AS lang, bytes
FROM first_lang"""

INGEST_LANGUAGES_SQL = "WITH " + LANGUAGE_ENTRIES_CTE + """
SELECT repo_name, CAST(pos AS INTEGER) AS position, name, size AS bytes FROM entries"""

DUPLICATE_LANGUAGE_RECORDS_SQL = """
SELECT repo_name, CAST(count(*) AS BIGINT) AS records,
       count(DISTINCT coalesce(CAST(language AS VARCHAR), '<null>')) = 1 AS identical
FROM repo_languages GROUP BY repo_name HAVING count(*) > 1"""

REPOS_PER_LANGUAGE_SQL = """
SELECT lang, CAST(count(*) AS BIGINT) AS count FROM langs GROUP BY lang"""

TOP_LANGUAGES_SQL = """
SELECT lang, CAST(count(*) AS BIGINT) AS amount FROM langs WHERE lang IS NOT NULL
GROUP BY lang ORDER BY amount DESC, lang LIMIT 50"""

LIST_REPO_LANGUAGES_SQL = "SELECT id, repo_name, lang, bytes FROM langs"

REPOS_BY_LANGUAGE_SQL = "SELECT id, repo_name, lang, bytes FROM langs WHERE lang = 'Python'"

LANGUAGE_OF_REPO_SQL = (
    "SELECT id, repo_name, lang, bytes FROM langs WHERE repo_name = 'stonebridge-sys/kernel-tree'"
)

FILES_WITH_LANGUAGE_SQL = """
SELECT f.id AS fileid, f.repo_name, f.path, l.lang, l.bytes
FROM file_listing f LEFT JOIN langs l ON l.repo_name = f.repo_name
WHERE f.id IS NOT NULL"""

FILES_PER_LANGUAGE_SQL = """
SELECT l.lang, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT f.repo_name) AS BIGINT) AS repos
FROM file_listing f LEFT JOIN langs l ON l.repo_name = f.repo_name
WHERE f.id IS NOT NULL GROUP BY l.lang"""

LAST_COMMIT_WITH_LANGUAGE_SQL = """
SELECT l.repo_name, l.lang, l.bytes, c.date FROM langs l JOIN last_commit c ON l.repo_name = c.repo_name"""

DAILY_COMMIT_TOTALS_SQL = """
SELECT c.date, CAST(count(*) AS BIGINT) AS count, CAST(sum(l.bytes) AS BIGINT) AS bytes
FROM langs l JOIN last_commit c ON l.repo_name = c.repo_name
WHERE c.date IS NOT NULL GROUP BY c.date"""

UPDATE_BY_ID_SQL = """
WITH latest AS (
    SELECT id, arg_max_null(repo_name, seq) AS repo_name, arg_max_null(date, seq) AS date
    FROM row_edits WHERE op = 'update' AND id IS NOT NULL GROUP BY id
)
SELECT t.id,
       CASE WHEN u.id IS NULL THEN t.repo_name ELSE u.repo_name END AS repo_name,
       CASE WHEN u.id IS NULL THEN t.date ELSE u.date END AS date
FROM last_commit t LEFT JOIN latest u ON u.id = t.id"""

DELETE_BY_ID_SQL = """
SELECT id, repo_name, date FROM last_commit t
WHERE NOT EXISTS (SELECT 1 FROM row_edits e WHERE e.op = 'delete' AND e.id = t.id)"""

SELECT_RECORDS_BY_IDS_SQL = """
SELECT t.id, t.repo_name, t.date FROM last_commit t JOIN row_edits e ON e.id = t.id"""

DUPLICATE_REPOS_SQL = """
SELECT repo_name, CAST(count(*) AS BIGINT) AS count FROM last_commit
WHERE repo_name IS NOT NULL GROUP BY repo_name HAVING count(*) > 1
ORDER BY repo_name LIMIT 20"""

KEEP_LATEST_ROWS_SQL = """
SELECT id, repo_name, date FROM last_commit a
WHERE NOT EXISTS (
    SELECT 1 FROM last_commit b WHERE b.repo_name = a.repo_name AND b.date > a.date
)"""

REPOS_BY_LAST_COMMIT_DAY_SQL = (
    "SELECT id, repo_name, date FROM last_commit WHERE date = DATE '2017-12-11'"
)

LAST_COMMIT_BY_NAME_SQL = (
    "SELECT id, repo_name, date FROM last_commit WHERE repo_name = 'amberquiet-4x/theme-83'"
)

LAST_COMMIT_BY_SLUG_SQL = LAST_COMMIT_BY_NAME_SQL

COMMIT_BY_ID_SQL = "SELECT id, repo_name, date FROM last_commit WHERE id = 3"

REJECT_REASONS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT shard, reason, CAST(count(*) AS BIGINT) AS lines
FROM parsed_commits WHERE reason IS NOT NULL GROUP BY shard, reason"""

DUPLICATE_COMMITS_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT commit_id AS commit, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT shard) AS BIGINT) AS shards, CAST(count(DISTINCT repo_name) AS BIGINT) AS repos
FROM accepted WHERE commit_id IS NOT NULL GROUP BY commit_id HAVING count(*) > 1"""

LANGUAGE_COVERAGE_PER_MONTH_SQL = "WITH " + PARSED_COMMITS_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE repo_name IN (SELECT repo_name FROM repo_languages)) AS BIGINT) AS matched,
       (CAST(count(*) FILTER (WHERE repo_name IN (SELECT repo_name FROM repo_languages)) AS DOUBLE)
        / CAST(count(*) AS DOUBLE)) * 100 AS percent_matched
FROM accepted GROUP BY 1"""

YEARLY_LANGUAGE_SHARE_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + f""",
per_lang AS (
    SELECT CAST(year(a.date) AS INTEGER) AS year, d.lang, CAST(sum(d.bytes) AS BIGINT) AS bytes,
           CAST(count(*) AS BIGINT) AS per_lang
    FROM accepted a JOIN dominant d ON a.repo_name = d.repo_name
    WHERE d.lang IN {REPORT_LANGUAGES_SQL}
    GROUP BY 1, 2
),
year_totals AS (SELECT year, CAST(sum(per_lang) AS BIGINT) AS total FROM per_lang GROUP BY year)
SELECT p.year, p.lang, p.bytes, p.per_lang, t.total,
       (CAST(p.per_lang AS DOUBLE) / CAST(t.total AS DOUBLE)) * 100 AS percents
FROM per_lang p JOIN year_totals t ON p.year = t.year"""

TOP_REPOSITORIES_SQL = "WITH " + PARSED_COMMITS_CTE + "," + DOMINANT_CTE + """,
per_repo AS (SELECT repo_name, CAST(count(*) AS BIGINT) AS commits FROM accepted GROUP BY repo_name),
top AS (SELECT * FROM per_repo ORDER BY commits DESC, repo_name LIMIT 20),
named AS (SELECT repo_name, lang FROM dominant
    QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY coalesce(bytes, -1) DESC, lang) = 1)
SELECT t.repo_name, t.commits, n.lang FROM top t LEFT JOIN named n ON n.repo_name = t.repo_name"""

EXPECTED_SQL = {
    "commits_with_language": COMMITS_WITH_LANGUAGE_SQL,
    "daily_language_activity": DAILY_LANGUAGE_ACTIVITY_SQL,
    "daily_commit_totals": DAILY_COMMIT_TOTALS_SQL,
    "monthly_commit_totals": MONTHLY_COMMIT_TOTALS_SQL,
    "last_commit_per_repo": LAST_COMMIT_PER_REPO_SQL,
    "last_commit_with_language": LAST_COMMIT_WITH_LANGUAGE_SQL,
    "repo_daily_commits": REPO_DAILY_COMMITS_SQL,
    "repo_activity_summary": REPO_ACTIVITY_SUMMARY_SQL,
    "unmatched_commit_repos": UNMATCHED_COMMIT_REPOS_SQL,
    "fold_daily_batches": FOLD_DAILY_BATCHES_SQL,
    "read_shard_range": READ_SHARD_RANGE_SQL,
    "ingest_commits": INGEST_COMMITS_SQL,
    "shard_line_counts": SHARD_LINE_COUNTS_SQL,
    "ingest_languages": INGEST_LANGUAGES_SQL,
    "read_epoch_pairs": READ_EPOCH_PAIRS_SQL,
    "read_dated_pairs": READ_DATED_PAIRS_SQL,
    "write_epoch_pairs": WRITE_EPOCH_PAIRS_SQL,
    "write_dated_pairs": WRITE_DATED_PAIRS_SQL,
    "extract_commits": EXTRACT_COMMITS_SQL,
    "monthly_language_share": MONTHLY_LANGUAGE_SHARE_SQL,
    "monthly_share_from_epoch_lines": MONTHLY_SHARE_FROM_EPOCH_LINES_SQL,
    "monthly_first_language_share": MONTHLY_FIRST_LANGUAGE_SHARE_SQL,
    "last_commit_language_share": LAST_COMMIT_LANGUAGE_SHARE_SQL,
    "selected_language_share": SELECTED_LANGUAGE_SHARE_SQL,
    "dominant_language": DOMINANT_LANGUAGE_SQL,
    "first_language": FIRST_LANGUAGE_SQL,
    "language_short_names": LANGUAGE_SHORT_NAMES_SQL,
    "repos_per_language": REPOS_PER_LANGUAGE_SQL,
    "top_languages": TOP_LANGUAGES_SQL,
    "files_with_language": FILES_WITH_LANGUAGE_SQL,
    "files_per_language": FILES_PER_LANGUAGE_SQL,
    "duplicate_language_records": DUPLICATE_LANGUAGE_RECORDS_SQL,
    "list_repo_languages": LIST_REPO_LANGUAGES_SQL,
    "repos_by_language": REPOS_BY_LANGUAGE_SQL,
    "language_of_repo": LANGUAGE_OF_REPO_SQL,
    "preview_monthly_share": PREVIEW_MONTHLY_SHARE_SQL,
    "monthly_share_all_languages": MONTHLY_SHARE_ALL_LANGUAGES_SQL,
    "monthly_language_rank": MONTHLY_LANGUAGE_RANK_SQL,
    "share_change_month_over_month": SHARE_CHANGE_MONTH_OVER_MONTH_SQL,
    "language_share_trend": LANGUAGE_SHARE_TREND_SQL,
    "update_by_id": UPDATE_BY_ID_SQL,
    "delete_by_id": DELETE_BY_ID_SQL,
    "select_records_by_ids": SELECT_RECORDS_BY_IDS_SQL,
    "duplicate_repos": DUPLICATE_REPOS_SQL,
    "keep_latest_rows": KEEP_LATEST_ROWS_SQL,
    "repos_by_last_commit_day": REPOS_BY_LAST_COMMIT_DAY_SQL,
    "last_commit_by_name": LAST_COMMIT_BY_NAME_SQL,
    "last_commit_by_slug": LAST_COMMIT_BY_SLUG_SQL,
    "commit_by_id": COMMIT_BY_ID_SQL,
    "reject_reasons": REJECT_REASONS_SQL,
    "duplicate_commits": DUPLICATE_COMMITS_SQL,
    "language_coverage_per_month": LANGUAGE_COVERAGE_PER_MONTH_SQL,
    "yearly_language_share": YEARLY_LANGUAGE_SHARE_SQL,
    "top_repositories": TOP_REPOSITORIES_SQL,
    "language_lifetime": LANGUAGE_LIFETIME_SQL,
    "developer_language_moves": DEVELOPER_LANGUAGE_MOVES_SQL,
    "repository_families": REPOSITORY_FAMILIES_SQL,
    "input_record_counts": INPUT_RECORD_COUNTS_SQL,
}


# Jobs that assign fresh ids: their rows without the new ids.  Tests compare
# these and check the id rules separately.
APPEND_WITH_IDS_ROWS_SQL = """
SELECT repo_name, date FROM last_commit
UNION ALL
SELECT repo_name, date FROM row_edits WHERE op = 'insert'"""

APPLY_ROW_EDITS_ROWS_SQL = """
WITH latest AS (
    SELECT id, arg_max_null(repo_name, seq) AS repo_name, arg_max_null(date, seq) AS date
    FROM row_edits WHERE op = 'update' AND id IS NOT NULL GROUP BY id
)
SELECT CASE WHEN u.id IS NULL THEN t.repo_name ELSE u.repo_name END AS repo_name,
       CASE WHEN u.id IS NULL THEN t.date ELSE u.date END AS date
FROM last_commit t LEFT JOIN latest u ON u.id = t.id
WHERE NOT EXISTS (SELECT 1 FROM row_edits d WHERE d.op = 'delete' AND d.id = t.id)
UNION ALL
SELECT repo_name, date FROM row_edits WHERE op = 'insert'"""

LOAD_LANGUAGES_ROWS_SQL = "WITH " + FIRST_CTE + """
SELECT repo_name, lang, bytes FROM langs
UNION ALL
SELECT repo_name, lang, bytes FROM first_lang WHERE bytes IS NOT NULL"""

LOAD_FILE_IDS_ROWS_SQL = "SELECT repo_name, id AS fileid FROM file_listing WHERE id IS NOT NULL"

LOAD_REPO_DAILY_COMMITS_ROWS_SQL = "WITH " + EPOCH_PAIRS_CTE + """
SELECT repo_name, date, CAST(count(*) AS BIGINT) AS commits FROM epoch_accepted GROUP BY repo_name, date"""

BUILD_LAST_COMMIT_TABLE_ROWS_SQL = "WITH " + PARSED_COMMITS_CTE + """,
candidates AS (
    SELECT repo_name, date FROM last_commit WHERE date IS NOT NULL
    UNION ALL
    SELECT repo_name, date FROM accepted
)
SELECT repo_name, max(date) AS date FROM candidates GROUP BY repo_name"""
