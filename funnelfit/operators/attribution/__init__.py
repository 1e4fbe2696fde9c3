"""Rule-based attribution of user journeys to marketing channels.

``sessions`` is a log with ``id`` (the user), ``session_id``, ``current_session_channel`` and
``session_timestamp``. Rows with the same ``session_id`` are duplicates and count once. ``funnel``
has at most one row per ``id``, with ``first_lead_channel`` and ``first_opportunity_channel``.
Channels are matched exactly. A session with a null channel counts towards its user's total but
receives no credit.
"""
