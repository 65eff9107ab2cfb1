"""Jobs that write to the warehouse. Each job is atomic and idempotent."""
