"""Store maintenance: table inspection, rejected event reporting and compaction."""
