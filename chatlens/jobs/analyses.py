"""Registry of named analyses. Each takes a ``History``, so it can run against a live archive."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from chatlens.functions.text import KEYWORD_STEMS
from chatlens.models.forecast import backtest_weekly_volume
from chatlens.models.rhythm import cluster_hourly_profiles, hourly_profiles
from chatlens.models.unanswered import HOLDOUT_START_DATE, predict_unanswered
from chatlens.operators import (
    authors,
    content,
    conversations,
    coverage,
    lengths,
    network,
    shares,
)
from chatlens.operators.history import History
from chatlens.operators.retention import author_retention
from chatlens.sources.scratch import ScratchFolder

Analysis = Callable[[History], DataFrame]


def build_analyses(
    stems: Sequence[str] = KEYWORD_STEMS,
    holdout_start: date = HOLDOUT_START_DATE,
    model_dir: str | None = None,
) -> dict[str, Analysis]:
    """Build the analysis registry for the given settings. Fitted models are retained only if ``model_dir`` is set."""

    def resolve_model_dir(history: History) -> str:
        return model_dir or ScratchFolder(history.messages.sparkSession).path("model")

    conversation_sizes = _from_author_counts(
        conversations.conversation_sizes, "conversation_day"
    )
    return {
        "chat_share": shares.chat_share,
        "chat_counts": lambda history: authors.chat_ranking(history.titled_like("%")),
        "user_share": shares.user_share,
        "weekday_share": shares.weekday_share,
        "user_weekday_share": shares.user_weekday_share,
        "user_weekday_ranked": shares.user_weekday_ranked,
        "month_share": shares.month_share,
        "year_month_share": shares.year_month_share,
        "user_month_ranked": shares.user_month_ranked,
        "content_type_share": shares.content_type_share,
        "user_content_type_ranked": shares.user_content_type_ranked,
        "message_hours": shares.message_hours,
        "keyword_filter": lambda history: shares.keyword_messages(
            history.messages, stems
        ),
        "keyword_month_share": lambda history: shares.keyword_month_share(
            history, stems
        ),
        "trending_terms": lambda history: content.trending_terms(history.messages),
        "linked_sites": lambda history: content.linked_sites(history.messages),
        "text_lengths": lengths.text_lengths,
        "avg_text_length": lengths.mean_length_ranking,
        "text_length_with_mean": lengths.text_lengths_with_mean,
        "text_length_boxplot": _from_author_counts(
            lengths.length_boxplot, "text_length"
        ),
        "approx_text_length_quartiles": lengths.approx_length_quartiles,
        "verbosity_correlation": lambda history: lengths.verbosity_correlation(
            history.author_tally(text_totals=True)
        ),
        "enriched_messages": authors.enriched_messages,
        "author_counts": _from_author_counts(authors.author_counts),
        "active_users": _from_author_counts(authors.active_authors),
        "weekday_counts": _from_author_counts(authors.weekday_counts, "day_number"),
        "author_weekday_counts": authors.messages_with_weekday_counts,
        "weekday_hour_heatmap": _from_author_counts(
            authors.weekday_hour_heatmap, "day_number", "hour"
        ),
        "author_hours": _from_author_counts(authors.author_hours, "day_number", "hour"),
        "content_type_counts": _from_author_counts(
            authors.content_type_counts, "content_type"
        ),
        "author_content_types": _from_author_counts(
            authors.author_content_types, "content_type"
        ),
        "content_type_leaders": _from_author_counts(
            authors.content_type_leaders, "content_type"
        ),
        "author_retention": author_retention,
        "approx_monthly_authors": lambda history: coverage.approx_monthly_authors(
            history.messages
        ),
        "conversation_sizes": conversation_sizes,
        "conversation_histogram": _compose(
            conversation_sizes, conversations.conversation_histogram
        ),
        "conversation_stats": _compose(
            conversation_sizes, conversations.conversation_stats
        ),
        "daytime_messages": conversations.daytime_messages,
        "drop_starter_repeats": conversations.drop_starter_repeats,
        "opening_pairs": conversations.opening_pairs,
        "opening_pair_counts": _compose(
            conversations.opening_pairs, conversations.opening_pair_counts
        ),
        "starter_counts": _compose(
            conversations.opening_pairs, conversations.starter_counts
        ),
        "starter_responder": conversations.daily_openings,
        "responder_pair_counts": _compose(
            conversations.daily_openings, conversations.responder_pair_counts
        ),
        "responder_counts": _compose(
            conversations.daily_openings, conversations.responder_counts
        ),
        "unanswered_rate": _compose(
            conversations.daily_openings, conversations.unanswered_rate
        ),
        "chat_author_overlap": network.chat_author_overlap,
        "chat_communities": network.chat_communities,
        "starter_influence": network.starter_influence,
        "author_rhythm_clusters": lambda history: cluster_hourly_profiles(
            hourly_profiles(history), resolve_model_dir(history)
        ),
        "unanswered_prediction": lambda history: predict_unanswered(
            history, holdout_start, resolve_model_dir(history)
        ),
        "chat_volume_forecast": lambda history: backtest_weekly_volume(
            history.messages,
            history.chats.selectExpr("chat_id AS id"),
            resolve_model_dir(history),
        ),
    }


def _from_author_counts(
    transform: Callable[[DataFrame], DataFrame], *dimensions: str
) -> Analysis:
    return lambda history: transform(history.author_tally(*dimensions))


def _compose(
    analysis: Analysis, transform: Callable[[DataFrame], DataFrame]
) -> Analysis:
    return lambda history: transform(analysis(history))
