"""Multi-armed bandit statistics and decision rules over logged rewards.

The log holds one row per pull: (experiment_id, strategy, seq, arm, reward).
A group is one (experiment_id, strategy); its arms are 1..n_arms of the
experiment. Decision rules follow the classic policies:

* warm-up: every arm is pulled once first, lowest arm first;
* UCB1: argmax mean + alpha * sqrt(2 ln j / n) with j = pulls - n_arms + 1;
* decaying epsilon-greedy: explore with probability min(1, c / j);
* Thompson sampling: argmax of one Beta(alpha, beta) draw per arm.

Ties go to the lowest arm after rounding to 12 decimals. Random draws are
hashes of (seed, group, trial, arm), so they never depend on partitioning.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.best_of_betas import best_of_betas
from orrery.functions.numeric import tie_round
from orrery.functions.random import uniform, with_beta_draw
from orrery.operators.scan import running_sums
from orrery.runtime import Workspace
from orrery.sources.quarantine import reason_column

GROUP = ["experiment_id", "strategy"]
LOG_COLUMNS = ["experiment_id", "strategy", "seq", "arm", "reward", "logged_at"]
FAILURE_THRESHOLD = 0.2


def tag_pulls(pulls_with_arms: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid pull) to pulls joined with their experiment's ``n_arms``.

    A pull is valid when its experiment is known, its arm lies in 1..n_arms and its
    reward is a number in [0, 1].
    """
    reason = reason_column(
        [
            (F.col("n_arms").isNull(), "unknown_experiment"),
            (F.col("arm").isNull() | (F.col("arm") < 1) | (F.col("arm") > F.col("n_arms")), "bad_arm"),
            (
                F.col("reward").isNull() | F.isnan("reward") | (F.col("reward") < 0) | (F.col("reward") > 1),
                "bad_reward",
            ),
        ]
    )
    return pulls_with_arms.withColumn("reason", reason)


def validate_pulls(pulls: DataFrame, experiments: DataFrame) -> DataFrame:
    """Distinct pulls with the experiment's ``n_arms`` and a ``reason`` (null when valid).

    Rows equal in (experiment_id, strategy, seq) are repeated deliveries of one pull.
    """
    distinct = pulls.dropDuplicates(["experiment_id", "strategy", "seq"])
    return tag_pulls(distinct.join(experiments.select("experiment_id", "n_arms"), "experiment_id", "left"))


def clean_log(validated: DataFrame, with_arms: bool = False) -> DataFrame:
    good = validated.where(F.col("reason").isNull())
    return good.select(*LOG_COLUMNS, *(["n_arms"] if with_arms else []))


def rejected_log(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason")


def binary_reward(reward: Column, threshold: float = FAILURE_THRESHOLD) -> Column:
    """0 below the threshold, 1 otherwise (the threshold itself succeeds)."""
    return F.when(reward < F.lit(threshold), F.lit(0.0)).otherwise(F.lit(1.0))


def arm_stats(log: DataFrame, threshold: float | None = None) -> DataFrame:
    """(experiment_id, strategy, arm, n_played, total_reward, mean_reward) of played arms."""
    r = binary_reward(F.col("reward"), threshold) if threshold is not None else F.col("reward")
    return (
        log.groupBy(*GROUP, "arm")
        .agg(F.count(F.lit(1)).alias("n_played"), F.sum(r).alias("total_reward"))
        .select(*GROUP, "arm", "n_played", "total_reward", (F.col("total_reward") / F.col("n_played")).alias("mean_reward"))
    )


def arm_table(stats: DataFrame, experiments: DataFrame) -> DataFrame:
    """Every arm 1..n_arms of every group with pulls, with its statistics (0 pulls when
    unplayed), the group's pull count ``n_total``, the trial index ``j`` of the next
    decision and ``first_unplayed``, the lowest unplayed arm (null when all are played).

    ``stats`` is the output of :func:`arm_stats` (or its streaming snapshot), so the
    table has at most groups x arms rows whatever the length of the log.
    """
    groups = stats.groupBy(*GROUP).agg(F.sum("n_played").cast("long").alias("n_total")).join(
        experiments.select("experiment_id", "n_arms"), "experiment_id"
    )
    arms = groups.select(*GROUP, "n_arms", "n_total", F.explode(F.sequence(F.lit(1), F.col("n_arms"))).alias("arm"))
    t = arms.join(stats.select(*GROUP, "arm", "n_played", "total_reward", "mean_reward"), [*GROUP, "arm"], "left").select(
        *GROUP, "arm", "n_arms", "n_total",
        F.coalesce("n_played", F.lit(0)).cast("long").alias("n_played"),
        F.coalesce("total_reward", F.lit(0.0)).alias("total_reward"),
        "mean_reward",
    )
    g = Window.partitionBy(*GROUP)
    return t.withColumn("first_unplayed", F.min(F.when(F.col("n_played") == 0, F.col("arm"))).over(g)).withColumn(
        "j", F.col("n_total") - F.col("n_arms") + 1
    )


def _argmax_arm(value: Column, window: Window) -> Column:
    """Arm with the largest rounded value in the window, lowest arm on ties."""
    return -F.max(F.struct(tie_round(value).alias("v"), (-F.col("arm")).alias("neg"))).over(window)["neg"]


def warmup_arms(table: DataFrame) -> DataFrame:
    """Arms still owed their first pull; ``is_next`` marks the lowest of each group."""
    return table.where(F.col("n_played") == 0).select(
        *GROUP, "arm", (F.col("arm") == F.col("first_unplayed")).alias("is_next")
    )


def ucb_value(mean: Column, n: Column, j: Column, alpha: float) -> Column:
    return mean + F.lit(alpha) * F.sqrt(F.try_divide(F.lit(2.0) * F.log(j.cast("double")), n))


def ucb1(table: DataFrame, alpha: float = 0.5) -> DataFrame:
    """One row per arm: its UCB value and whether UCB1 pulls it next."""
    g = Window.partitionBy(*GROUP)
    all_played = F.col("first_unplayed").isNull()
    t = table.withColumn("ucb", F.when(all_played, ucb_value(F.col("mean_reward"), F.col("n_played"), F.col("j"), alpha)))
    t = t.withColumn("_best", _argmax_arm(F.col("ucb"), g))
    chosen = F.when(all_played, F.col("arm") == F.col("_best")).otherwise(F.col("arm") == F.col("first_unplayed"))
    return t.select(*GROUP, "arm", "n_played", "mean_reward", "ucb", chosen.alias("chosen"))


def epsilon_greedy(table: DataFrame, c: float = 16.0, seed: int = 0) -> DataFrame:
    """One row per group: exploration rate, greedy arm, whether it explores and the arm pulled."""
    g = Window.partitionBy(*GROUP)
    t = table.withColumn("_greedy", _argmax_arm(F.col("mean_reward"), g))
    groups = t.groupBy(*GROUP).agg(
        F.first("n_arms").alias("n_arms"),
        F.first("n_total").alias("n_total"),
        F.first("j").alias("j"),
        F.first("first_unplayed").alias("first_unplayed"),
        F.first("_greedy").alias("greedy"),
    )
    return _epsilon_decision(groups, c, seed, trial=F.col("n_total")).select(
        *GROUP, "epsilon", F.col("greedy_arm").cast("int"), "explored", F.col("arm").cast("int")
    )


def _epsilon_decision(groups: DataFrame, c: float, seed: int, trial: Column) -> DataFrame:
    warm = F.col("first_unplayed").isNotNull()
    eps = F.least(F.lit(1.0), F.lit(c) / F.col("j").cast("double"))
    explore = uniform(seed, "experiment_id", "strategy", trial, 1) < eps
    random_arm = (F.floor(uniform(seed, "experiment_id", "strategy", trial, 2) * F.col("n_arms")) + 1).cast("int")
    return groups.select(
        "*",
        F.when(~warm, eps).alias("epsilon"),
        F.when(~warm, F.col("greedy")).alias("greedy_arm"),
        F.when(warm, F.lit(False)).otherwise(explore).alias("explored"),
        F.when(warm, F.col("first_unplayed")).when(explore, random_arm).otherwise(F.col("greedy")).alias("arm"),
    )


def beta_posterior(table: DataFrame) -> DataFrame:
    """Beta(1, 1) prior updated by fractional rewards: alpha = 1 + S, beta = 1 + n - S."""
    return table.select(
        *GROUP, "arm",
        (F.lit(1.0) + F.col("total_reward")).alias("alpha"),
        (F.lit(1.0) + F.col("n_played") - F.col("total_reward")).alias("beta"),
    )


def win_probability(log: DataFrame, experiments: DataFrame) -> DataFrame:
    """(experiment_id, arm, n_played, p_best): how likely each arm's success rate is the experiment's highest.

    Pulls of all strategies count together, with the posterior of
    :func:`beta_posterior`; arms never pulled have a row too. A task solves one
    experiment from one row per arm.
    """
    played = log.groupBy("experiment_id", "arm").agg(F.count(F.lit(1)).alias("n_played"), F.sum("reward").alias("total"))
    arms = experiments.join(played.select("experiment_id").distinct(), "experiment_id", "left_semi").select(
        "experiment_id", F.explode(F.sequence(F.lit(1), "n_arms")).alias("arm")
    )
    table = arms.join(played, ["experiment_id", "arm"], "left").fillna(0, ["n_played", "total"])

    def solve(arms: pd.DataFrame) -> pd.DataFrame:
        alpha, beta = 1.0 + arms["total"], 1.0 + arms["n_played"] - arms["total"]
        return arms[["experiment_id", "arm", "n_played"]].assign(p_best=best_of_betas(alpha.to_numpy(), beta.to_numpy()))

    return table.groupBy("experiment_id").applyInPandas(solve, "experiment_id bigint, arm int, n_played bigint, p_best double")


def beta_posterior_compounding(log: DataFrame, table: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Posterior under the cumulative rule that adds running totals after every pull.

    With S_m the reward total of an arm's first m pulls and n pulls in all,
    alpha = 1 + sum_m S_m and beta = 1 + sum_m (m - S_m). Since
    sum_m S_m = (n + 1) S_n - sum_i r_i * pos_i, only each pull's position within
    its arm is needed, which a balanced prefix count provides.
    """
    pos = running_sums(
        log.select(*GROUP, "arm", "seq", "reward"), by=[*GROUP, "arm"], order=[F.col("seq")],
        sums={"pos": F.lit(1).cast("long")}, workspace=workspace,
    )
    per_arm = pos.groupBy(*GROUP, "arm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reward").alias("s"), F.sum(F.col("reward") * F.col("pos")).alias("rp")
    )
    t = table.select(*GROUP, "arm").join(per_arm, [*GROUP, "arm"], "left")
    n, s, rp = F.coalesce("n", F.lit(0)).cast("double"), F.coalesce("s", F.lit(0.0)), F.coalesce("rp", F.lit(0.0))
    alpha_sum = (n + 1) * s - rp
    return t.select(
        *GROUP, "arm",
        (F.lit(1.0) + alpha_sum).alias("alpha"),
        (F.lit(1.0) + n * (n + 1) / 2 - alpha_sum).alias("beta"),
    )


def thompson(table: DataFrame, seed: int = 0) -> DataFrame:
    """One Beta draw per arm from its posterior; the largest draw wins after warm-up."""
    g = Window.partitionBy(*GROUP)
    post = table.select(
        *GROUP, "arm", "n_total", "first_unplayed",
        (F.lit(1.0) + F.col("total_reward")).alias("alpha"),
        (F.lit(1.0) + F.col("n_played") - F.col("total_reward")).alias("beta"),
    )
    t = with_beta_draw(
        post, F.col("alpha"), F.col("beta"), seed, ("experiment_id", "strategy", "n_total", "arm"), "theta"
    )
    best = -F.max(F.struct(F.col("theta"), (-F.col("arm")).alias("neg"))).over(g)["neg"]
    chosen = F.when(F.col("first_unplayed").isNull(), F.col("arm") == best).otherwise(F.col("arm") == F.col("first_unplayed"))
    return t.select(*GROUP, "arm", "alpha", "beta", "theta", chosen.alias("chosen"))


def history_by_arm(log_with_arms: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """For every pull and every arm of its experiment: the arm's pulls and reward total
    over the group's strictly earlier pulls (columns n_before, s_before).

    Each pull is expanded to n_arms rows and scanned per (group, arm) in seq
    order with a balanced prefix sum, so one long experiment does not become one task.
    """
    expanded = log_with_arms.select(
        *GROUP, "seq", F.col("arm").alias("logged_arm"), "reward", "n_arms",
        F.explode(F.sequence(F.lit(1), F.col("n_arms"))).alias("arm"),
    )
    hit = F.col("arm") == F.col("logged_arm")
    return running_sums(
        expanded, by=[*GROUP, "arm"], order=[F.col("seq")],
        sums={
            "n_before": F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("long"),
            "s_before": F.when(hit, F.col("reward")).otherwise(F.lit(0.0)),
        },
        exclusive=True, workspace=workspace,
    )


def _replay_base(history: DataFrame) -> DataFrame:
    """History rows with the per-pull quantities every policy needs."""
    w = Window.partitionBy(*GROUP, "seq")
    return (
        history.withColumn("h_size", F.sum("n_before").over(w))
        .withColumn("first_unplayed", F.min(F.when(F.col("n_before") == 0, F.col("arm"))).over(w))
        .withColumn("j", F.col("h_size") - F.col("n_arms") + 1)
        .withColumn("mean_before", F.try_divide(F.col("s_before"), F.col("n_before").cast("double")))
    )


def policy_audit_ucb1(history: DataFrame, alpha: float = 0.5) -> DataFrame:
    w = Window.partitionBy(*GROUP, "seq")
    t = _replay_base(history)
    t = t.withColumn("_ucb", ucb_value(F.col("mean_before"), F.col("n_before"), F.col("j"), alpha))
    t = t.withColumn("_best", _argmax_arm(F.when(F.col("first_unplayed").isNull(), F.col("_ucb")), w))
    picked = t.where(F.col("arm") == F.col("logged_arm")).select(
        *GROUP, "seq", "logged_arm",
        F.coalesce("first_unplayed", "_best").cast("int").alias("policy_arm"), "reward",
    )
    return picked.select(
        *GROUP, "seq", "logged_arm", "policy_arm", (F.col("policy_arm") == F.col("logged_arm")).alias("matched"), "reward"
    )


def policy_audit_epsilon_greedy(history: DataFrame, c: float = 16.0, seed: int = 0) -> DataFrame:
    w = Window.partitionBy(*GROUP, "seq")
    t = _replay_base(history).withColumn("_greedy", _argmax_arm(F.col("mean_before"), w))
    per_pull = t.where(F.col("arm") == F.col("logged_arm")).select(
        *GROUP, "seq", "logged_arm", "reward", "n_arms", "j", "first_unplayed", F.col("_greedy").alias("greedy")
    )
    decided = _epsilon_decision(per_pull, c, seed, trial=F.col("seq"))
    return decided.select(
        *GROUP, "seq", "logged_arm", "epsilon", F.col("greedy_arm").cast("int"),
        F.col("arm").cast("int").alias("policy_arm"), "reward",
    )


def policy_audit_thompson(history: DataFrame, seed: int = 0) -> DataFrame:
    w = Window.partitionBy(*GROUP, "seq")
    t = _replay_base(history)
    t = t.withColumn("alpha", F.lit(1.0) + F.col("s_before")).withColumn(
        "beta", F.lit(1.0) + F.col("n_before") - F.col("s_before")
    )
    t = with_beta_draw(t, F.col("alpha"), F.col("beta"), seed, ("experiment_id", "strategy", "seq", "arm"), "theta")
    t = t.withColumn("_best", -F.max(F.struct(F.col("theta"), (-F.col("arm")).alias("neg"))).over(w)["neg"])
    return t.where(F.col("arm") == F.col("logged_arm")).select(
        *GROUP, "seq", "logged_arm", "alpha", "beta",
        F.coalesce("first_unplayed", "_best").cast("int").alias("policy_arm"), "reward",
    )


def running_mean_curve(log: DataFrame, value: Column, name: str, workspace: Workspace | None = None) -> DataFrame:
    """(experiment_id, strategy, n_game, name): running mean of ``value`` in seq order."""
    run = running_sums(
        log.select(*GROUP, "seq", value.alias("_v")), by=GROUP, order=[F.col("seq")],
        sums={"n_game": F.lit(1).cast("long"), "_sum": F.col("_v")}, workspace=workspace,
    )
    return run.select(*GROUP, "n_game", (F.col("_sum") / F.col("n_game")).alias(name))


def reward_curve(log: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    return running_mean_curve(log, F.col("reward"), "mean_reward", workspace)


def reward_curve_binary(log: DataFrame, threshold: float = FAILURE_THRESHOLD, workspace: Workspace | None = None) -> DataFrame:
    return running_mean_curve(log, binary_reward(F.col("reward"), threshold), "mean_reward", workspace)


def failure_curve(log: DataFrame, threshold: float = FAILURE_THRESHOLD, workspace: Workspace | None = None) -> DataFrame:
    failed = F.lit(1.0) - binary_reward(F.col("reward"), threshold)
    return running_mean_curve(log, failed, "failure_rate", workspace)


def regret_curve(log: DataFrame, experiments: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(experiment_id, strategy, n_game_shown, regret): what each strategy lost so far against
    always pulling the experiment's best arm in hindsight.

    The best arm has the highest mean reward over the pulls of all strategies
    together. The first n_arms points of a curve are hidden but stay in its sums.
    """
    means = log.groupBy("experiment_id", "arm").agg(F.avg("reward").alias("mean"))
    best = means.groupBy("experiment_id").agg(F.max("mean").alias("best")).join(experiments.select("experiment_id", "n_arms"), "experiment_id")
    run = running_sums(
        log.select(*GROUP, "seq", "reward"), by=GROUP, order=[F.col("seq")],
        sums={"n_game": F.lit(1).cast("long"), "_sum": F.col("reward")}, workspace=workspace,
    )
    return run.join(best, "experiment_id").select(
        *GROUP, (F.col("n_game") - F.col("n_arms")).alias("n_game_shown"), (F.col("n_game") * F.col("best") - F.col("_sum")).alias("regret")
    ).where(F.col("n_game_shown") > 0)


def compare_strategies(curves: dict[str, DataFrame], warmup: DataFrame) -> DataFrame:
    """Stack named curves (value in their last column), hiding each experiment's first
    ``warmup`` points (``warmup`` has experiment_id and n_arms)."""
    stacked = None
    for name, c in curves.items():
        value_col = c.columns[-1]
        part = c.select(*GROUP, F.lit(name).alias("curve"), "n_game", F.col(value_col).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    w = warmup.select("experiment_id", "n_arms")
    return stacked.join(w, "experiment_id").select(
        *GROUP, "curve", (F.col("n_game") - F.col("n_arms")).alias("n_game_shown"), "value"
    ).where(F.col("n_game_shown") > 0)


def decide_next_arm(table: DataFrame, seed: int = 0, alpha: float = 0.5, c: float = 16.0) -> DataFrame:
    """(experiment_id, strategy, rule, next_arm): each group decided by the rule named by
    its strategy ('ucb1', 'epsilon_greedy' or 'thompson')."""
    u = ucb1(table, alpha).where("chosen").select(*GROUP, F.col("arm").alias("ucb_arm"))
    e = epsilon_greedy(table, c, seed).select(*GROUP, F.col("arm").alias("eps_arm"))
    t = thompson(table, seed).where("chosen").select(*GROUP, F.col("arm").alias("ts_arm"))
    joined = u.join(e, GROUP).join(t, GROUP)
    rule = F.col("strategy")
    arm = (
        F.when(rule == "ucb1", F.col("ucb_arm"))
        .when(rule == "epsilon_greedy", F.col("eps_arm"))
        .when(rule == "thompson", F.col("ts_arm"))
    )
    return joined.select(*GROUP, rule.alias("rule"), arm.cast("int").alias("next_arm"))


def experiment_report(log: DataFrame, rejected: DataFrame, experiments: DataFrame, stats: DataFrame) -> DataFrame:
    """Per group with clean pulls: title, pulls, rejected pulls, mean reward, failure rate, best arm."""
    g = Window.partitionBy(*GROUP)
    best = stats.withColumn("_best", _argmax_arm(F.col("mean_reward"), g)).where(F.col("arm") == F.col("_best")).select(
        *GROUP, F.col("arm").alias("best_arm"), F.col("mean_reward").alias("best_mean")
    )
    summary = log.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_pulls"),
        F.avg("reward").alias("mean_reward"),
        F.avg(F.lit(1.0) - binary_reward(F.col("reward"))).alias("failure_rate"),
    )
    rej = rejected.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rejected"))
    return (
        summary.join(experiments.select("experiment_id", "title"), "experiment_id", "left")
        .join(rej, GROUP, "left")
        .join(best, GROUP, "left")
        .select(
            *GROUP, "title", "n_pulls", F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
            "mean_reward", "failure_rate", F.col("best_arm").cast("int"), "best_mean",
        )
    )
