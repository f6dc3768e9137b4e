"""paperlake: Spark jobs for curating, analysing and searching a scholarly-paper corpus.

Operators in :mod:`paperlake.operators` are functions from DataFrames to a
DataFrame. Jobs in :mod:`paperlake.plans` read the corpus tables from a
folder and compose the operators with their default parameters;
:mod:`paperlake.streaming` holds the Structured Streaming jobs.
"""

from paperlake.session import build_session, ensure_checkpoint_dir, prepare_session, scaled_settings

__all__ = ["build_session", "ensure_checkpoint_dir", "prepare_session", "scaled_settings"]
