"""Writers: run-partitioned audit tables, snapshots, manifests and routed files."""
