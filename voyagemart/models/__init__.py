"""Models trained on the fact table: durations, voyage types, arrivals and ship segments."""
