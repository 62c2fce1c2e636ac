"""Bandit-analysis jobs over the logged arm pulls.

Every job starts from the clean log: one row per (experiment_id, strategy,
seq), with a known experiment, an arm in 1..n_arms and a reward in [0, 1].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import bandits as bd
from orrery.operators.regression import normal_qq, ols_residuals, ols_summary
from orrery.operators.scan import positions
from orrery.plans.common import staged, tables, write_result
from orrery.runtime import Workspace


def _validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pulls, experiments = tables(spark, data_dir, "arm_pulls", "experiments")
    return staged(spark, bd.validate_pulls(pulls, experiments), "validated"), experiments


def _clean(spark: SparkSession, data_dir: str, with_arms: bool = False) -> DataFrame:
    return bd.clean_log(_validated(spark, data_dir)[0], with_arms)


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    validated, experiments = _validated(spark, data_dir)
    return bd.arm_table(bd.arm_stats(bd.clean_log(validated)), experiments)


def arm_pulls_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean log; invalid pulls go to the quarantine with bad_arm, bad_reward or unknown_experiment."""
    validated, _ = _validated(spark, data_dir)
    write_result(spark, bd.rejected_log(validated), out_dir, "arm_pulls_clean", "quarantine")
    return write_result(spark, bd.clean_log(validated), out_dir, "arm_pulls_clean", "pulls")


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulls, total and mean reward of every played arm per experiment and strategy."""
    return bd.arm_stats(_clean(spark, data_dir))


def arm_stats_binary(spark: SparkSession, data_dir: str, threshold: float = bd.FAILURE_THRESHOLD) -> DataFrame:
    """Arm statistics with rewards turned into success (at least ``threshold``) or failure."""
    return bd.arm_stats(_clean(spark, data_dir), threshold=threshold)


def warmup_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arms of each group still owed their first pull; the lowest is next."""
    return bd.warmup_arms(_table(spark, data_dir))


def ucb1(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """UCB1 value of every arm and the arm the rule pulls next, per group."""
    return bd.ucb1(_table(spark, data_dir), alpha)


def epsilon_greedy(spark: SparkSession, data_dir: str, c: float = 16.0, seed: int = 0) -> DataFrame:
    """Exploration rate, greedy arm and the arm decaying epsilon-greedy pulls next, per group."""
    return bd.epsilon_greedy(_table(spark, data_dir), c, seed)


def beta_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta posterior of every arm's success rate (uniform prior, fractional rewards)."""
    return bd.beta_posterior(_table(spark, data_dir))


def beta_posterior_compounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta parameters under the cumulative rule that adds running totals after every pull."""
    validated, experiments = _validated(spark, data_dir)
    log = bd.clean_log(validated)
    return bd.beta_posterior_compounding(log, bd.arm_table(bd.arm_stats(log), experiments))


def thompson(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One Beta draw per arm and the arm Thompson sampling pulls next, per group."""
    return bd.thompson(_table(spark, data_dir), seed)


def _history(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    return bd.history_by_arm(_clean(spark, data_dir, with_arms=True), workspace=ws)


def policy_audit_ucb1(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """For every clean pull, the arm UCB1 would have chosen from the earlier pulls only."""
    return bd.policy_audit_ucb1(_history(spark, data_dir, Workspace(spark, "audit")), alpha)


def policy_audit_epsilon_greedy(spark: SparkSession, data_dir: str, c: float = 16.0, seed: int = 0) -> DataFrame:
    """For every clean pull, epsilon-greedy's rate, greedy arm and choice from earlier pulls."""
    return bd.policy_audit_epsilon_greedy(_history(spark, data_dir, Workspace(spark, "audit")), c, seed)


def policy_audit_thompson(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """For every clean pull, the logged arm's posterior and Thompson sampling's choice."""
    return bd.policy_audit_thompson(_history(spark, data_dir, Workspace(spark, "audit")), seed)


def reward_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean reward in log (seq) order, per group."""
    return bd.reward_curve(_clean(spark, data_dir))


def failure_curve(spark: SparkSession, data_dir: str, threshold: float = bd.FAILURE_THRESHOLD) -> DataFrame:
    """Running share of rewards below the threshold, per group."""
    return bd.failure_curve(_clean(spark, data_dir), threshold)


def reward_curve_binary(spark: SparkSession, data_dir: str, threshold: float = bd.FAILURE_THRESHOLD) -> DataFrame:
    """Running success rate with rewards turned into 0 or 1 at the threshold, per group."""
    return bd.reward_curve_binary(_clean(spark, data_dir), threshold)


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward and failure curves of all groups stacked, warm-up points hidden."""
    log = _clean(spark, data_dir)
    _, experiments = _validated(spark, data_dir)
    curves = {"reward": bd.reward_curve(log), "failure": bd.failure_curve(log)}
    return bd.compare_strategies(curves, experiments)


def arm_regret_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running regret of every strategy against the experiment's best arm in hindsight."""
    validated, experiments = _validated(spark, data_dir)
    return bd.regret_curve(bd.clean_log(validated), experiments)


def arm_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does an arm's reward change over time? A line of reward on the pull's position for every arm, with its significance and residuals.

    The choice rules assume steady arms, so a significant slope speaks against
    them. ``qq_correlation`` is near 1 where residuals look normal, as the
    significance supposes. Arms with fewer than three pulls have no figures.
    """
    group = ["experiment_id", "strategy"]
    by = [*group, "arm"]
    ws = Workspace(spark, "arm-drift")
    numbered = positions(_clean(spark, data_dir), group, [F.col("seq")], "n_game", ws)
    points = ws.persist(numbered.select(*by, F.col("n_game").cast("double").alias("x"), F.col("reward").alias("y")), "points")
    summary = ws.persist(ols_summary(points, by=by), "summary")
    qq = normal_qq(ols_residuals(points, by=by), by=by)
    normal = qq.groupBy(*by).agg(F.corr("sample", "theoretical").alias("qq_correlation"))
    enough, uneven = F.col("n") >= 3, F.col("t_slope").isNotNull()
    figures = ["intercept", "slope", "se_slope", "t_slope", "p_slope", "r_squared", "resid_q1", "resid_median", "resid_q3"]
    return summary.join(normal, by, "left").select(
        *by, "n", *[F.when(enough, F.col(c)).alias(c) for c in figures], F.when(enough & uneven, F.col("qq_correlation")).alias("qq_correlation")
    )


def arm_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each arm is its experiment's best one, given all logged rewards; tells when to stop."""
    validated, experiments = _validated(spark, data_dir)
    return bd.win_probability(bd.clean_log(validated), experiments)


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: pulls, rejected pulls, mean reward, failure rate and current best arm."""
    validated, experiments = _validated(spark, data_dir)
    log = bd.clean_log(validated)
    return bd.experiment_report(log, bd.rejected_log(validated), experiments, bd.arm_stats(log))


# Expected-result SQL (DuckDB, raw tables as views under their names) stating what
# each deterministic bandit job returns; the tests compare the jobs with it.

CLEAN_LOG_CTE = """
d AS (SELECT * FROM arm_pulls QUALIFY row_number() OVER (PARTITION BY experiment_id, strategy, seq) = 1),
vd AS (
    SELECT d.*, x.n_arms,
           CASE WHEN x.n_arms IS NULL THEN 'unknown_experiment'
                WHEN d.arm IS NULL OR d.arm < 1 OR d.arm > x.n_arms THEN 'bad_arm'
                WHEN d.reward IS NULL OR isnan(d.reward) OR d.reward < 0 OR d.reward > 1 THEN 'bad_reward'
           END AS reason
    FROM d LEFT JOIN experiments x ON x.experiment_id = d.experiment_id
),
c AS (SELECT experiment_id, strategy, seq, arm, reward, logged_at, n_arms FROM vd WHERE reason IS NULL),
st AS (
    SELECT experiment_id, strategy, arm, count(*) AS n_played, sum(reward) AS total_reward,
           sum(reward) / count(*) AS mean_reward
    FROM c GROUP BY experiment_id, strategy, arm
),
g AS (SELECT experiment_id, strategy, any_value(n_arms) AS n_arms, count(*) AS n_total FROM c GROUP BY experiment_id, strategy),
ga AS (SELECT experiment_id, strategy, n_arms, n_total, CAST(unnest(generate_series(1, n_arms)) AS INTEGER) AS arm FROM g),
tb AS (
    SELECT ga.*, coalesce(st.n_played, 0) AS n_played, coalesce(st.total_reward, 0.0) AS total_reward,
           st.mean_reward, n_total - n_arms + 1 AS j,
           min(CASE WHEN st.n_played IS NULL THEN ga.arm END) OVER (PARTITION BY ga.experiment_id, ga.strategy)
               AS first_unplayed
    FROM ga LEFT JOIN st ON st.experiment_id = ga.experiment_id AND st.strategy = ga.strategy AND st.arm = ga.arm
)
"""


def _curve_sql(value: str, name: str) -> str:
    return f"""
WITH {CLEAN_LOG_CTE}
SELECT experiment_id, strategy,
       row_number() OVER w AS n_game,
       avg({value}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {name}
FROM c
WINDOW w AS (PARTITION BY experiment_id, strategy ORDER BY seq)
"""


ARM_PULLS_CLEAN_SQL = f"WITH {CLEAN_LOG_CTE} SELECT experiment_id, strategy, seq, arm, reward, logged_at FROM c"

ARM_STATS_SQL = f"WITH {CLEAN_LOG_CTE} SELECT * FROM st"

ARM_STATS_BINARY_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT experiment_id, strategy, arm, count(*) AS n_played,
       sum(CASE WHEN reward < 0.2 THEN 0.0 ELSE 1.0 END) AS total_reward,
       sum(CASE WHEN reward < 0.2 THEN 0.0 ELSE 1.0 END) / count(*) AS mean_reward
FROM c GROUP BY experiment_id, strategy, arm
"""

# Streaming the log gives the batch statistics once every pull has arrived.
ARM_STATS_STREAM_SQL = ARM_STATS_SQL

WARMUP_ARMS_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT experiment_id, strategy, arm, arm = first_unplayed AS is_next FROM tb WHERE n_played = 0
"""

UCB1_SQL = f"""
WITH {CLEAN_LOG_CTE},
u AS (
    SELECT *, CASE WHEN first_unplayed IS NULL
                   THEN mean_reward + 0.5 * sqrt(2.0 * ln(j) / n_played) END AS ucb
    FROM tb
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, strategy ORDER BY round(ucb, 12) DESC NULLS LAST, arm)
              AS pos
    FROM u
)
SELECT experiment_id, strategy, arm, n_played, mean_reward, ucb,
       CASE WHEN first_unplayed IS NULL THEN pos = 1 ELSE arm = first_unplayed END AS chosen
FROM b
"""

BETA_POSTERIOR_SQL = f"""
WITH {CLEAN_LOG_CTE}
SELECT experiment_id, strategy, arm, 1.0 + total_reward AS alpha, 1.0 + n_played - total_reward AS beta FROM tb
"""

BETA_POSTERIOR_COMPOUNDING_SQL = f"""
WITH {CLEAN_LOG_CTE},
run AS (
    SELECT experiment_id, strategy, arm,
           row_number() OVER w AS m,
           sum(reward) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_m
    FROM c
    WINDOW w AS (PARTITION BY experiment_id, strategy, arm ORDER BY seq)
),
agg AS (SELECT experiment_id, strategy, arm, sum(s_m) AS sa, sum(m - s_m) AS sb FROM run GROUP BY ALL)
SELECT tb.experiment_id, tb.strategy, tb.arm,
       1.0 + coalesce(agg.sa, 0.0) AS alpha, 1.0 + coalesce(agg.sb, 0.0) AS beta
FROM tb LEFT JOIN agg ON agg.experiment_id = tb.experiment_id AND agg.strategy = tb.strategy AND agg.arm = tb.arm
"""

POLICY_AUDIT_UCB1_SQL = f"""
WITH {CLEAN_LOG_CTE},
x AS (
    SELECT c.experiment_id, c.strategy, c.seq, c.arm AS logged_arm, c.reward, c.n_arms,
           CAST(unnest(generate_series(1, c.n_arms)) AS INTEGER) AS arm
    FROM c
),
hist AS (
    SELECT *,
           coalesce(sum(CASE WHEN arm = logged_arm THEN 1 ELSE 0 END) OVER w, 0) AS n_before,
           coalesce(sum(CASE WHEN arm = logged_arm THEN reward ELSE 0.0 END) OVER w, 0.0) AS s_before
    FROM x
    WINDOW w AS (PARTITION BY experiment_id, strategy, arm ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
per AS (
    SELECT *,
           sum(n_before) OVER p - n_arms + 1 AS j,
           min(CASE WHEN n_before = 0 THEN arm END) OVER p AS first_unplayed
    FROM hist
    WINDOW p AS (PARTITION BY experiment_id, strategy, seq)
),
scored AS (
    SELECT *, CASE WHEN n_before > 0 THEN s_before / n_before + 0.5 * sqrt(2.0 * ln(j) / n_before) END AS ucb
    FROM per
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, strategy, seq
                                 ORDER BY round(ucb, 12) DESC NULLS LAST, arm) AS pos
    FROM scored
),
pick AS (
    SELECT experiment_id, strategy, seq, any_value(first_unplayed) AS first_unplayed,
           max(CASE WHEN pos = 1 THEN arm END) AS best_arm
    FROM best GROUP BY experiment_id, strategy, seq
)
SELECT c.experiment_id, c.strategy, c.seq, c.arm AS logged_arm,
       CAST(coalesce(pick.first_unplayed, pick.best_arm) AS INTEGER) AS policy_arm,
       coalesce(pick.first_unplayed, pick.best_arm) = c.arm AS matched, c.reward
FROM c JOIN pick ON pick.experiment_id = c.experiment_id AND pick.strategy = c.strategy AND pick.seq = c.seq
"""

REWARD_CURVE_SQL = _curve_sql("reward", "mean_reward")

REWARD_CURVE_BINARY_SQL = _curve_sql("CASE WHEN reward < 0.2 THEN 0.0 ELSE 1.0 END", "mean_reward")

FAILURE_CURVE_SQL = _curve_sql("CASE WHEN reward < 0.2 THEN 1.0 ELSE 0.0 END", "failure_rate")

COMPARE_STRATEGIES_SQL = f"""
WITH {CLEAN_LOG_CTE},
curves AS (
    SELECT experiment_id, strategy, n_arms,
           row_number() OVER w AS n_game,
           avg(reward) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reward_value,
           avg(CASE WHEN reward < 0.2 THEN 1.0 ELSE 0.0 END)
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failure_value
    FROM c
    WINDOW w AS (PARTITION BY experiment_id, strategy ORDER BY seq)
)
SELECT experiment_id, strategy, 'reward' AS curve, n_game - n_arms AS n_game_shown, reward_value AS value
FROM curves WHERE n_game > n_arms
UNION ALL
SELECT experiment_id, strategy, 'failure' AS curve, n_game - n_arms AS n_game_shown, failure_value AS value
FROM curves WHERE n_game > n_arms
"""

EXPERIMENT_REPORT_SQL = f"""
WITH {CLEAN_LOG_CTE},
best AS (
    SELECT experiment_id, strategy, arm AS best_arm, mean_reward AS best_mean
    FROM st
    QUALIFY row_number() OVER (PARTITION BY experiment_id, strategy ORDER BY round(mean_reward, 12) DESC, arm) = 1
),
rej AS (SELECT experiment_id, strategy, count(*) AS n_rejected FROM vd WHERE reason IS NOT NULL GROUP BY ALL),
s AS (
    SELECT experiment_id, strategy, count(*) AS n_pulls, avg(reward) AS mean_reward,
           avg(CASE WHEN reward < 0.2 THEN 1.0 ELSE 0.0 END) AS failure_rate
    FROM c GROUP BY experiment_id, strategy
)
SELECT s.experiment_id, s.strategy, x.title, s.n_pulls, coalesce(rej.n_rejected, 0) AS n_rejected,
       s.mean_reward, s.failure_rate, best.best_arm, best.best_mean
FROM s
LEFT JOIN experiments x ON x.experiment_id = s.experiment_id
LEFT JOIN rej ON rej.experiment_id = s.experiment_id AND rej.strategy = s.strategy
LEFT JOIN best ON best.experiment_id = s.experiment_id AND best.strategy = s.strategy
"""
