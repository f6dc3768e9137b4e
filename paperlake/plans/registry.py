"""Name of every job and the function that runs it, for the command line and tests."""

from __future__ import annotations

from paperlake.plans import answers, curation, evaluation, feed, kpi, refresh, search, streams


def query_functions() -> dict:
    return {
        "submission_dates": curation.submission_dates,
        "filter_target_categories": curation.filter_target_categories,
        "filter_recent_papers": curation.filter_recent_papers,
        "curate_recent_papers": curation.curate_recent_papers,
        "curation_audit_counts": curation.curation_audit_counts,
        "corpus_quality_report": curation.corpus_quality_report,
        "decode_paper_messages": kpi.decode_paper_messages,
        "paper_message_quarantine": kpi.paper_message_quarantine,
        "encode_paper_messages": kpi.encode_paper_messages,
        "topic_reconciliation": kpi.topic_reconciliation,
        "unified_corpus": kpi.unified_corpus,
        "analysis_columns": kpi.analysis_columns,
        "category_year_counts": kpi.category_year_counts,
        "top_authors": kpi.top_authors,
        "keyword_tags": kpi.keyword_tags,
        "keyword_trends": kpi.keyword_trends,
        "growing_topics": kpi.growing_topics,
        "citation_lookup_state": kpi.citation_lookup_state,
        "papers_with_citations": kpi.papers_with_citations,
        "citations_for_age": kpi.citations_for_age,
        "pending_citation_ids": kpi.pending_citation_ids,
        "author_name_variants": kpi.author_name_variants,
        "kpi_report": kpi.kpi_report,
        "kpi_report_subset": kpi.kpi_report_subset,
        "refresh_trend_reports": refresh.refresh_trend_reports,
        "latest_paper_vectors": evaluation.latest_paper_vectors,
        "nearest_neighbours": evaluation.nearest_neighbours,
        "relevant_ranks": evaluation.relevant_ranks,
        "retrieval_metrics": evaluation.retrieval_metrics,
        "primary_categories": evaluation.primary_categories,
        "neighbour_category_overlap": evaluation.neighbour_category_overlap,
        "spot_check_neighbours": evaluation.spot_check_neighbours,
        "sample_papers": evaluation.sample_papers,
        "approximate_search": evaluation.approximate_search,
        "kmeans_clusters": evaluation.kmeans_clusters,
        "judged_search_quality": evaluation.judged_search_quality,
        "compare_encoders": evaluation.compare_encoders,
        "topic_map": evaluation.topic_map,
        "cluster_scores": evaluation.cluster_scores,
        "tfidf_vectors": evaluation.tfidf_vectors,
        "tfidf_retrieval_scores": evaluation.tfidf_retrieval_scores,
        "build_paper_index": search.build_paper_index,
        "semantic_search": search.semantic_search,
        "semantic_search_since": search.semantic_search_since,
        "approximate_semantic_search": search.approximate_semantic_search,
        "parse_feed_pages": feed.parse_feed_pages,
        "feed_parse_counts": feed.feed_parse_counts,
        "merge_category_feeds": feed.merge_category_feeds,
        "read_poll_marks": feed.read_poll_marks,
        "category_high_water_marks": feed.category_high_water_marks,
        "resolve_poll_cutoffs": feed.resolve_poll_cutoffs,
        "select_new_feed_entries": feed.select_new_feed_entries,
        "live_feed_update": feed.live_feed_update,
        "live_feed_stream": streams.live_feed_stream,
        "dedup_live_stream": streams.dedup_live_stream,
        "category_year_counts_stream": streams.category_year_counts_stream,
        "land_replay_topic": streams.land_replay_topic,
        "land_replay_counts": streams.land_replay_counts,
        "consume_live_updates": streams.consume_live_updates,
        "search_stored_index": streams.search_stored_index,
        "alert_on_new_papers": streams.alert_on_new_papers,
        "live_index_provenance": streams.live_index_provenance,
        "live_update_run": streams.live_update_run,
        "classify_questions": answers.classify_questions,
        "classify_fallback": answers.classify_fallback,
        "trend_lookup_for_questions": answers.trend_lookup_for_questions,
        "answer_prompts": answers.answer_prompts,
        "answer_questions": answers.answer_questions,
        "answer_mixed": answers.answer_mixed,
    }
