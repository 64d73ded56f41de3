"""Every deterministic job equals its DuckDB statement on the test tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import data_dir
from reelflow.plans import analytics, feed, files, recommender, site, splits
from reelflow.streaming import event_time, jobs

CASES = [
    (files.route_records, files.ROUTED_RECORDS_SQL),
    (files.parse_genres, files.PARSED_GENRES_SQL),
    (files.parse_occupations, files.PARSED_OCCUPATIONS_SQL),
    (files.parse_movies, files.PARSED_MOVIES_SQL),
    (files.parse_users, files.PARSED_USERS_SQL),
    (files.parse_ratings, files.PARSED_RATINGS_SQL),
    (files.genre_decode, files.DECODED_GENRES_SQL),
    (files.release_year, files.RELEASE_YEARS_SQL),
    (files.join_movies, files.JOINED_MOVIES_SQL),
    (files.all_in_one, files.ALL_IN_ONE_SQL),
    (files.extract_documents, files.ALL_IN_ONE_SQL),
    (files.read_documents, files.ALL_IN_ONE_SQL),
    (files.orphan_ratings, files.ORPHAN_RATINGS_SQL),
    (files.movies_missing_url, files.MISSING_URL_SQL),
    (files.sample_rows, files.FIRST_DOCUMENTS_SQL),
    (files.training_rows, files.TRAINING_ROWS_SQL),
    (feed.parse_messages, feed.PARSED_MESSAGES_SQL),
    (feed.valid_messages, feed.VALID_MESSAGES_SQL),
    (feed.quarantine_messages, feed.QUARANTINED_MESSAGES_SQL),
    (feed.doc_movie, feed.MOVIE_DOCUMENTS_SQL),
    (feed.doc_user, feed.USER_DOCUMENTS_SQL),
    (feed.doc_rating, feed.RATING_DOCUMENTS_SQL),
    (feed.doc_all_in_one, feed.ALL_IN_ONE_DOCUMENTS_SQL),
    (feed.movies_clean, feed.CLEAN_MOVIES_SQL),
    (feed.rating_key_collisions, feed.RATING_KEY_COLLISIONS_SQL),
    (feed.duplicate_messages, feed.DUPLICATE_MESSAGES_SQL),
    (feed.movies_table, feed.MOVIES_TABLE_SQL),
    (feed.users_table, feed.USERS_TABLE_SQL),
    (feed.ratings_table, feed.RATINGS_TABLE_SQL),
    (feed.contract_movies, feed.CONTRACT_MOVIES_SQL),
    (feed.contract_ratings, feed.CONTRACT_RATINGS_SQL),
    (feed.merge_feed_into_ratings, feed.MERGED_RATINGS_SQL),
    (feed.catalog_count, feed.CATALOG_COUNT_SQL),
    (feed.catalog_pages, feed.CATALOG_PAGES_SQL),
    (feed.catalog_page, feed.CATALOG_FIRST_PAGE_SQL),
    (feed.catalog_all_pages, feed.CATALOG_PAGE_NUMBERS_SQL),
    (feed.title_cards, feed.TITLE_CARDS_SQL),
    (feed.title_search, feed.TITLE_SEARCH_SQL),
    (feed.title_search_all, feed.TITLE_SEARCH_ALL_SQL),
    (feed.search_by_relevance, feed.RELEVANT_TITLES_SQL),
    (jobs.consume_feed, feed.ALL_IN_ONE_DOCUMENTS_SQL),
    (jobs.upsert_movies, feed.MOVIES_TABLE_SQL),
    (jobs.upsert_users, feed.USERS_TABLE_SQL),
    (jobs.upsert_ratings, feed.RATINGS_TABLE_SQL),
    (jobs.fan_out, jobs.TABLE_SIZES_SQL),
    (jobs.stream_top_movies, jobs.TOP_MOVIES_BY_MESSAGES_SQL),
    (analytics.top_movies, analytics.TOP_MOVIES_SQL),
    (analytics.top_movies_by_genre, analytics.TOP_MOVIES_BY_GENRE_SQL),
    (analytics.movie_rating_stats, analytics.MOVIE_RATING_STATS_SQL),
    (analytics.dataset_info, analytics.DATASET_INFO_SQL),
    (analytics.latest_ratings, analytics.LATEST_RATINGS_SQL),
    (analytics.active_users, analytics.ACTIVE_USERS_SQL),
    (analytics.complete_users, analytics.COMPLETE_USERS_SQL),
    (analytics.domain_violations, analytics.DOMAIN_VIOLATIONS_SQL),
    (analytics.id_density, analytics.ID_DENSITY_SQL),
    (analytics.member_activity, analytics.MEMBER_ACTIVITY_SQL),
    (analytics.feed_lag, analytics.LATE_MESSAGES_SQL),
    (analytics.late_messages_dropped, analytics.DROPPED_MESSAGES_SQL),
    (analytics.audience_report, analytics.AUDIENCE_SQL),
    (analytics.similar_films, analytics.SIMILAR_FILMS_SQL),
    (analytics.reconcile_tables, analytics.RECONCILED_TABLES_SQL),
    (jobs.consume_topic, jobs.TOPIC_RATINGS_SQL),
    (event_time.publish_hourly_ratings, event_time.HOURLY_RATINGS_SQL),
    (event_time.rating_sessions, event_time.RATING_SESSIONS_SQL),
    (event_time.document_history, event_time.FILM_HISTORY_SQL),
    (splits.hash_split, splits.HASH_SPLIT_SQL),
    (recommender.baseline_rmse, recommender.BASELINE_RMSE_SQL),
    (splits.kfold, splits.KFOLD_SQL),
    (splits.all_but_n, splits.ALL_BUT_N_SQL),
    (splits.all_but_n_capped, splits.ALL_BUT_N_CAPPED_SQL),
    (splits.make_splits, splits.SPLIT_ROWS_SQL),
    (site.serve_catalog_pages, site.CATALOG_PAGE_ANSWERS_SQL),
    (site.serve_user_lookups, site.USER_LOOKUP_ANSWERS_SQL),
    (site.serve_documents_by_position, site.DOCUMENT_ANSWERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}"
                                               for j, _ in CASES])
def test_job_equals_statement(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)
