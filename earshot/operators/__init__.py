"""Relational transformations that take DataFrames and return a DataFrame.

Shared schemas:

=========  ======================================  ==============================================
plays      ``user_id, song_id[, frequency]``       cleaned plays; ``frequency`` if pre-aggregated
credits    ``song_id, artist_id, credits``         catalog credit count per song and artist
segments   ``user_id, segment_id``                 provided or learned cohorts; one row per user
subjects   ``notify_id, artist_id``                distinct artists per notification
clicks     ``notify_id, user_id, click_date``      cleaned clicks, including duplicates
targets    ``segment_id, artist_id, listens``      the single target artist for each cohort
routes     ``notify_id, segment_id, artist_id``    the cohorts that receive each notification
=========  ======================================  ==============================================

A *listen* is a play joined to a credit for its song. Ties are always broken by the smallest id.
"""
