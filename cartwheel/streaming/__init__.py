"""The order feed and status messages processed as Structured Streaming queries.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts where
its last committed micro-batch ended. Sinks are written per micro-batch into a partition
named by the batch id and replaced whole when a batch is re-run, which makes each batch's
output exactly-once; tables are read back as the merge of those partitions.
"""
