"""Shared SQL fragments for the reference queries, written for correctness rather than performance."""

from halfstar.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

IS_VALID = "user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"
IS_DATED = f"ts BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
RATED_AT = f"make_timestamp((CASE WHEN {IS_DATED} THEN ts END) * 1000000)"
YEAR_IDX = f"CAST(year({RATED_AT}) - 1994 AS INTEGER)"
MONTH_IDX = f"CAST(month({RATED_AT}) AS INTEGER)"
DAY_RECEIVED = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"

EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
GRID = "list_transform(range(41), lambda step: step / 4)"

ITEM_GENRES = """(
    SELECT DISTINCT item_id, trim(piece, ' ') AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""

# Explodes each row of ``scored`` into one row per nested model.
NESTED_MODELS = """
    unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['mean', 'item', 'item_user', 'item_user_year', 'all']) AS model,
    unnest([mu, mu + b_item, mu + b_item + b_user, mu + b_item + b_user + b_year, prediction]) AS estimate"""


def valid(table: str = "ratings") -> str:
    """Return a subquery that selects the valid rows of ``table``."""
    return f"(SELECT * FROM {table} WHERE {IS_VALID})"


def with_time(table: str) -> str:
    """Return a subquery that adds ``year_idx`` and ``month_idx`` to ``table``."""
    return f"(SELECT *, {YEAR_IDX} AS year_idx, {MONTH_IDX} AS month_idx FROM {table})"


def dated(table: str = "ratings") -> str:
    """Return a subquery for the valid rows of ``table`` with an in-range timestamp, adding time features."""
    return with_time(f"(SELECT * FROM {table} WHERE {IS_VALID} AND {IS_DATED})")


def stats(key: str) -> str:
    """Return a subquery that aggregates valid ratings into ``n`` and ``avg_rating`` per ``key``."""
    return f"(SELECT {key}, count(*) AS n, avg(rating) AS avg_rating FROM {valid()} GROUP BY ALL)"


def position(order_by: str, partition_by: str | None = None) -> str:
    """Return a 1-based ``row_number`` expression aliased as ``position``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY {order_by}) AS INTEGER) AS position"


def rmse(prediction: str = "prediction") -> str:
    """Return an aggregate expression for the root mean squared error of ``prediction``."""
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def fit(
    train_table: str,
    lambdas: str = "[5]",
    effects: int = 4,
    mean_table: str | None = None,
) -> str:
    """Return CTEs (``mean``, ``item_effect``, ...) that fit the first ``effects`` effects for each of ``lambdas``."""
    ctes = [
        f"mean AS (SELECT avg(rating) AS mu FROM {mean_table or train_table})",
        f"""left_0 AS (
            SELECT *, rating - (SELECT mu FROM mean) AS e, CAST(unnest({lambdas}) AS DOUBLE) AS lam FROM {train_table})""",
    ]
    for step, (name, key) in enumerate(_EFFECTS[:effects]):
        ctes += [
            f"""{name}_effect AS (
                SELECT lam, {key}, count(*) AS n, sum(e) / (count(*) + lam) AS b
                FROM left_{step} GROUP BY lam, {key})""",
            f"""left_{step + 1} AS (
                SELECT r.* REPLACE (e - b AS e) FROM left_{step} r JOIN {name}_effect USING (lam, {key}))""",
        ]
    return ",\n".join(ctes)


def score(
    train_table: str, test_table: str, lambdas: str = "[5]", effects: int = 4
) -> str:
    """Return the :func:`fit` CTEs plus ``scored``: ``test_table`` with ``lam``, ``mu``, effects and ``prediction``."""
    selected_effects = _EFFECTS[:effects]
    columns = "".join(f", {name}_effect.b AS b_{name}" for name, _ in selected_effects)
    terms = "".join(f" + {name}_effect.b" for name, _ in selected_effects)
    joins = "".join(
        f" LEFT JOIN {name}_effect USING (lam, {key})" for name, key in selected_effects
    )
    test_rows = f"(SELECT *, (SELECT mu FROM mean) AS mu, CAST(unnest({lambdas}) AS DOUBLE) AS lam FROM {test_table})"
    scored_cte = f"scored AS (SELECT h.*{columns}, mu{terms} AS prediction FROM {test_rows} h{joins})"
    return f"{fit(train_table, lambdas, effects)},\n{scored_cte}"


def histogram(
    source_query: str, width: float | None = None, log10: bool = False
) -> str:
    """Return a query that computes a histogram of column ``x`` of ``source_query``."""
    bin_width = (
        "CASE WHEN max(x) - min(x) > 1e-10 THEN (max(x) - min(x)) / 24 ELSE 0.1 END"
        if width is None
        else width
    )
    edge_template = "pow(10, {})" if log10 else "{}"
    return f"""
WITH points AS (SELECT CAST({'log10(x)' if log10 else 'x'} AS DOUBLE) AS x FROM ({source_query})),
grid AS (SELECT CAST({bin_width} AS DOUBLE) AS w, w / 2 + floor((min(x) - w / 2) / w) * w AS origin FROM points),
counts AS (
    SELECT CAST(greatest(0, ceil((x - (SELECT origin FROM grid)) / (SELECT w FROM grid) - 1e-8) - 1) AS BIGINT) AS bin,
           count(*) AS n
    FROM points GROUP BY 1),
bins AS (SELECT *, unnest(range((SELECT max(bin) + 1 FROM counts))) AS bin FROM grid)
SELECT bin, {edge_template.format('origin + bin * w')} AS lower, {edge_template.format('origin + (bin + 1) * w')} AS upper,
       coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (bin)"""


def _parse_number(field: str, pattern: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({field}, ' '), '{pattern}') THEN TRY_CAST({field} AS {data_type}) END"


_EFFECTS = [
    ("item", "item_id"),
    ("user", "user_id"),
    ("year", "year_idx"),
    ("month", "month_idx"),
]
FIELDS = r"regexp_replace(line, '\r$', '') AS text, string_split(text, '::') AS f"

PARSED_RATING_LINES = f"""(
    SELECT line_id, file_name, line,
           {_parse_number('f[1]', '[0-9]{1,18}')} AS user_id,
           {_parse_number('f[2]', '[0-9]{1,18}')} AS item_id,
           {_parse_number('f[3]', '[0-9]+([.][0-9]+)?', 'DOUBLE')} AS rating,
           {_parse_number('f[4]', '[0-9]{1,10}')} AS ts,
           CASE WHEN trim(text, ' ') = '' THEN 'blank'
                WHEN len(f) <> 4 THEN 'field_count'
                WHEN user_id IS NULL THEN 'user_id'
                WHEN item_id IS NULL THEN 'item_id'
                WHEN rating IS NULL OR rating NOT BETWEEN 0.5 AND 5 THEN 'rating'
                WHEN ts IS NULL THEN 'ts' END AS reason
    FROM (SELECT *, {FIELDS} FROM rating_lines))"""

PARSED_MOVIE_LINES = f"""(
    SELECT line_id, f[1] AS id_text, {_parse_number('f[1]', '[0-9]{1,18}')} AS item_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, {FIELDS} FROM movie_lines))"""
