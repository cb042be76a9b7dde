"""SQL fragments shared by the DuckDB reference queries."""

LIKES = "count(*) FILTER (WHERE action = 'like')"
VIEWS = "count(*) FILTER (WHERE action = 'view')"
CTR = f"({LIKES} / nullif({VIEWS}, 0))"
COUNTS = f"{LIKES} AS likes, {VIEWS} AS views"
COUNTS_AND_CTR = f"{COUNTS}, {CTR} AS ctr"

FEED = "(SELECT *, time::DATE AS event_date FROM feed_actions)"
MESSAGES = "(SELECT *, time::DATE AS event_date FROM message_actions)"
APP = f"""(SELECT *, true AS in_feed FROM {FEED}
  UNION ALL BY NAME SELECT *, false AS in_feed FROM {MESSAGES})"""

WEEK = "date_trunc('week', time)::DATE"
FIRST_DAY = "(SELECT min(time)::DATE FROM feed_actions)"
LAST_DAY = "(SELECT max(time)::DATE FROM feed_actions)"
IS_SENDER = "user_id IN (SELECT user_id FROM message_actions)"

YESTERDAY = "time::DATE = DATE '2024-06-29'"
PAST_WEEK = "time::DATE BETWEEN DATE '2024-06-23' AND DATE '2024-06-29'"
AA_WEEK = "time::DATE BETWEEN DATE '2024-05-24' AND DATE '2024-05-30'"
AB_WEEK = "time::DATE BETWEEN DATE '2024-05-31' AND DATE '2024-06-06'"
AB_EVENTS = f"(SELECT * FROM {FEED} WHERE {AB_WEEK} AND exp_group IN (1, 2))"

COHORTS = """(
  SELECT user_id, time::DATE AS cohort_date, min(source) AS source
  FROM feed_actions
  WHERE (user_id, time) IN (SELECT (user_id, min(time)) FROM feed_actions GROUP BY user_id)
  GROUP BY ALL)"""

# The five primes of the XXH64 specification.
_XXHASH64_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def round_half_even(value: str, digits: int) -> str:
    return f"(round_even(({value}) * {10**digits}, 0) / {10**digits})"


def percent_change(current: str, previous: str) -> str:
    return round_half_even(
        f"(({current}) - ({previous})) / nullif({previous}, 0) * 100", 1
    )


def date_spine(start: str, end: str, step: int = 1) -> str:
    """Build a subquery with one ``day`` every ``step`` days from ``start`` to ``end`` inclusive."""
    return f"(SELECT unnest(generate_series({start}, {end}, INTERVAL {step} DAY))::DATE AS day)"


def unpivot_dimensions(table: str, *dimensions: str) -> str:
    """Unpivot ``dimensions`` into name and string value pairs, keeping all original columns."""
    selects = (
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value FROM {table}"
        for name in dimensions
    )
    return f"({' UNION ALL '.join(selects)})"


def with_bucket(table: str) -> str:
    """Add a ``bucket`` column: the XXH64 hash of the eight-byte ``user_id``, modulo 50."""
    p1, p2, p3, p4, p5 = (f"{prime}::UHUGEINT" for prime in _XXHASH64_PRIMES)
    modulus = f"{2**64}::UHUGEINT"
    steps = [
        f"h * {p2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {p1}, {p5} + 8::UHUGEINT)",
        "(h << 27) | (h >> 37)",
        f"h * {p1} + {p4}",
        f"xor(h, h >> 33) * {p2}",
        f"xor(h, h >> 29) * {p3}",
        "xor(h, h >> 32)",
    ]
    hashed = f"SELECT *, (user_id::HUGEINT + {2**64})::UHUGEINT % {modulus} AS h FROM {table}"
    for step in steps:
        hashed = f"SELECT * REPLACE (({step}) % {modulus} AS h) FROM ({hashed})"
    return f"(SELECT * EXCLUDE (h), (h % 50::UHUGEINT)::INT AS bucket FROM ({hashed}))"


def _integral(integrand: str, low: str, high: str) -> str:
    """Build SQL that integrates an expression in ``x`` using tanh-sinh quadrature."""
    unit_node = "1 / (1 + exp(-pi() * sinh(i / 64)))"
    node = f"""{{'x': {low} + ({high} - {low}) * {unit_node},
      'w': pi() * cosh(i / 64) * {unit_node} * (1 - {unit_node}) / 64}}"""
    return f"""({high} - {low}) * list_sum(list_transform(
      list_transform(range(-192, 193), lambda i: {node}),
      lambda node: node.w * list_transform([node.x], lambda x: {integrand})[1]))"""


def chi_square_tail(statistic: str, dof: str = "1") -> str:
    density = f"""exp((({dof}) - 1) * ln(greatest(x, 1e-300)) - x * x / 2
      - (({dof}) / 2 - 1) * ln(2) - lgamma(greatest({dof}, 1) / 2))"""
    return _integral(density, f"sqrt({statistic})", f"(sqrt({statistic} + {dof}) + 12)")


def welch(table: str, by: str = "") -> str:
    """Build SQL for Welch's t-test, grouped by the columns in ``by``.

    ``table`` must have a boolean ``control`` column and a value column ``v``.
    """
    keys = f"{by}, " if by else ""
    arm_aggregates = ",\n".join(
        f"""count(v) FILTER (WHERE {cond}) AS n_{arm}, avg(v) FILTER (WHERE {cond}) AS mean_{arm},
        var_samp(v) FILTER (WHERE {cond}) * (count(DISTINCT v) FILTER (WHERE {cond}) > 1)::INT
          / nullif(n_{arm}, 0) AS q_{arm}"""
        for arm, cond in {"control": "control", "treatment": "NOT control"}.items()
    )
    upper_bound = "least(pi() / 2, angle + 12 / sqrt(dof))"
    tail = _integral("pow(abs(cos(x)), dof - 1)", "angle", upper_bound)
    return f"""(
  SELECT {keys}n_control, n_treatment, mean_control, mean_treatment, t, dof,
    2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * {tail} AS p_value
  FROM (
    SELECT *, nullif(q_control + q_treatment, 0) AS q,
      (mean_control - mean_treatment) / sqrt(q) AS t,
      q * q / (q_control ** 2 / (n_control - 1) + q_treatment ** 2 / (n_treatment - 1)) AS dof,
      atan(abs(t) / sqrt(dof)) AS angle
    FROM (SELECT {keys}{arm_aggregates} FROM {table} GROUP BY {by or "()"})))"""


def mann_whitney(table: str, by: str = "") -> str:
    """Build SQL for the Mann-Whitney U test using mid-ranks. Takes the same input as ``welch``."""
    keys = f"{by}, " if by else ""
    return f"""(
  SELECT {keys}n_control, n_treatment, u, z,
    CASE WHEN z <= 0 THEN 1 ELSE {chi_square_tail("z * z")} END AS p_value
  FROM (
    SELECT *, (n_control + n_treatment)::DOUBLE AS n,
      nullif(n_control * n_treatment, 0) AS pairs,
      CASE WHEN pairs > 0 THEN rank_sum - n_control * (n_control + 1) / 2 END AS u,
      CASE WHEN varies THEN
        (abs(u - pairs / 2) - 0.5) / sqrt(pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))) END AS z
    FROM (
      SELECT {keys}count(*) FILTER (WHERE control) AS n_control,
        count(*) FILTER (WHERE NOT control) AS n_treatment,
        sum(lowest + (tied - 1) / 2) FILTER (WHERE control) AS rank_sum,
        sum(tied * tied - 1) AS tie_term, min(v) < max(v) AS varies
      FROM (
        SELECT *, rank() OVER (PARTITION BY {keys}true ORDER BY v) AS lowest,
          count(*) OVER (PARTITION BY {keys}v) AS tied
        FROM {table} WHERE v IS NOT NULL)
      GROUP BY {by or "()"})))"""


def summary_statistics(table: str, by: str) -> str:
    """Build SQL for descriptive statistics of column ``v`` per group."""
    return f"""
SELECT {by}, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS maximum
FROM {table} GROUP BY ALL"""


def histogram(
    table: str, by: str = "", grouped: str = "observed", bins: int | None = None
) -> str:
    """Build SQL for a histogram of column ``v``.

    ``grouped`` may be a subquery that adds group labels to the ``observed`` CTE.
    """
    keys = f"{by}, " if by else ""
    freedman_diaconis_bins = "r * pow(n, 1 / 3) / nullif(2 * q, 0)"
    auto_bins = (
        f"ceil(greatest(log2(n) + 1, least(2 * sqrt(n), {freedman_diaconis_bins})))"
    )
    return f"""
WITH observed AS (SELECT * FROM {table} WHERE v IS NOT NULL),
layout AS (
  SELECT low, r, (CASE WHEN r > 0 THEN {bins or auto_bins} ELSE 1 END)::INT AS k
  FROM (
    SELECT count(*) AS n, min(v) AS low, max(v) - min(v) AS r,
      quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS q
    FROM observed)),
bins AS (SELECT *, unnest(range(k))::INT AS bin FROM layout)
SELECT {keys}bin, low + r * bin / k AS bin_low, low + r * (bin + 1) / k AS bin_high,
  count(*) FILTER (WHERE r = 0 OR bin = least(k - 1, floor((v - low) / r * k))) AS units
FROM {grouped}, bins GROUP BY ALL"""
