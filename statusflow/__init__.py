"""statusflow: member-status reconciliation on Spark.

Sponsors send roster files of member records. A run resolves each record to
``claimed``, ``unclaimed`` or ``terminated`` against the stored current state,
finds the statuses that changed, appends them to a history log and upserts
them into the current-state table. Around that job sit loaders with declared
schemas, feed-quality and state reports, history analytics, a replay of
every file in arrival order, and a streaming form of the job.
"""
