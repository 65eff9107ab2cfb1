"""Parse batched Play response bodies into envelopes, typed sections, outcomes, prices and documents."""
