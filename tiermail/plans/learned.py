"""Jobs that train on the mail log to handle missing verdicts and compromised member accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tiermail.functions import rules, traits
from tiermail.functions.addresses import extract_domain
from tiermail.operators import anomalies, verdict_model
from tiermail.operators.triage import (
    deduplicate_messages,
    with_outcome,
    with_sender_entry,
)
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs
from tiermail.sources.scratch import materialize

# Period at the end of the training data that is held out to tune the decision threshold.
VALIDATION_PERIOD = timedelta(days=3)
# Withholding Benign only prompts a manual review, so a threshold of 0.5 is enough.
HIGH_RISK_THRESHOLD = 0.5


def attack_verdict_model(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the external verdicts of mail before ``Settings.train_before``, and score the rest.

    Overwrites ``verdict_model`` and uses the saved model to write ``attack_scores``. Evaluation
    metrics against the later verdicts are appended to ``verdict_model_quality``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    model_table = outputs.table("verdict_model")
    examples = deduplicate_messages(_get_training_mail(inputs), _label(), _all_traits())
    model = model_table.replace(verdict_model.fit(examples))
    scoring_mail = _get_scoring_mail(inputs).select(
        "message_id", _label(), _all_traits()
    )
    scored = verdict_model.score(scoring_mail, model).select(
        "message_id", "label", "score"
    )
    scores = outputs.table("attack_scores").replace(scored)
    metrics = verdict_model.evaluate_auc(scores).withColumn(
        "model", lit(model_table.location())
    )
    outputs.table("verdict_model_quality").append(metrics)
    return scores.drop("label")


def learned_verdict_triage(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Triage inbound mail on or after ``Settings.train_before`` using predicted verdicts.

    Naive Bayes is overconfident, so the decision threshold is tuned on the last days of the
    training data, scored by a model fitted on the preceding days.
    """
    inputs = Inputs(spark, in_dir, settings)
    is_held_out = (col("mail_date") >= settings.train_before - VALIDATION_PERIOD).alias(
        "recent"
    )
    examples = deduplicate_messages(
        _get_training_mail(inputs), is_held_out, _label(), _all_traits()
    )
    period_models = materialize(verdict_model.fit(examples, "recent"), "model")
    threshold = _tune_threshold(inputs, period_models.filter("NOT recent"), is_held_out)
    model = period_models.groupBy("trait").agg(
        *[F.sum(n).alias(n) for n in ("attacks", "others")]
    )
    scoring_mail = _get_scoring_mail(inputs).select(
        "message_id", "sender", "other_hits", _all_traits()
    )
    enriched = with_sender_entry(scoring_mail, views.live_members(inputs)).drop(
        "sender"
    )
    prediction = col("score") >= threshold
    threat = rules.is_threat(
        lit(True), col("other_hits"), prediction, settings.require_rule_hit
    )
    scored = verdict_model.score(enriched, model).withColumn("threat", threat)
    return with_outcome(scored, inputs.tiers).select(
        "message_id", "tier", prediction.alias("predicted_malicious"), "classification"
    )


def compromised_member_anomalies(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute an anomaly score per member and day, without using verdicts."""
    inputs = Inputs(spark, in_dir, settings)
    indicators = [
        column.alias(name) for name, column in anomalies.risk_indicators().items()
    ]
    daily_stats = anomalies.aggregate_daily_sender_stats(
        views.inbound_mail(inputs, "sender", "mail_date", *indicators)
    )
    member_stats = daily_stats.join(views.live_lists(inputs, "sender"), "sender").drop(
        "tier_rank"
    )
    scored = anomalies.with_anomaly_score(materialize(member_stats, "member-days"))
    return scored.select("sender", "mail_date", "message_count", "anomaly_score")


def member_mail_content_screening(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen members' inbound mail by subject, links and attachments before classifying it Benign.

    Feature weights are learned from verdicts on non-member mail. Verdicts on member mail only set
    the class prior. A message with a high ``risk`` or an executable keeps its tier but is marked
    ``withheld`` and left unclassified; the evidence columns show why.
    """
    inputs = Inputs(spark, in_dir, settings)
    has_executable = traits.has_executable(col("attachment_names")).alias("executable")
    mail = views.mail_log(inputs).filter("inbound")
    features = mail.select(
        "message_id", "sender", has_executable, _label(), _content_traits()
    )
    enriched = with_sender_entry(features, views.live_members(inputs)).distinct()
    enriched = materialize(
        enriched.withColumn("member", col("tier_rank").isNotNull()), "traits"
    )

    is_member = col("member")
    models = materialize(verdict_model.fit(enriched, "member"), "model")
    scored = verdict_model.score(
        enriched.filter(is_member).select(
            "message_id", "sender", "tier_rank", "executable", "traits"
        ),
        models.filter(~is_member),
        traits.CONTENT_FEATURE_TYPES,
        prior=verdict_model.attack_rate(models.filter(is_member)),
    )
    withheld = col("executable") | (col("risk") > HIGH_RISK_THRESHOLD)
    return inputs.tiers.named(scored.withColumnRenamed("score", "risk")).withColumns(
        {"withheld": withheld, "classification": when(~withheld, rules.BENIGN)}
    )


def _tune_threshold(inputs: Inputs, model: DataFrame, is_held_out: Column) -> float:
    """Tune the threshold on held-out non-member mail whose outcome depends on the verdict."""
    validation_mail = _get_training_mail(inputs).filter(is_held_out)
    candidates = (
        validation_mail.filter("other_hits > 0")
        if inputs.settings.require_rule_hit
        else validation_mail
    )
    features = candidates.select("message_id", "sender", _label(), _all_traits())
    non_member_mail = with_sender_entry(features, views.live_members(inputs)).filter(
        "tier_rank IS NULL"
    )
    return verdict_model.find_best_threshold(
        verdict_model.score(non_member_mail.drop("sender"), model)
    )


def _get_training_mail(inputs: Inputs) -> DataFrame:
    in_training_period = col("mail_date") < inputs.settings.train_before
    return views.mail_log(inputs).filter(
        col("inbound") & in_training_period & col("verdict").isNotNull()
    )


def _get_scoring_mail(inputs: Inputs) -> DataFrame:
    in_scoring_period = col("mail_date") >= inputs.settings.train_before
    return views.mail_log(inputs).filter(col("inbound") & in_scoring_period)


def _label() -> Column:
    return (col("verdict") == rules.MALICIOUS_VERDICT).alias("label")


def _content_traits() -> Column:
    columns = map(col, ("subject", "link_hosts", "attachment_names"))
    return traits.extract_content_features(*columns).alias("traits")


def _all_traits() -> Column:
    domain = extract_domain(col("sender_email"))
    context = traits.extract_context_features(
        domain, col("other_rules.name"), col("ts")
    )
    return concat(_content_traits(), context).alias("traits")
