"""Match plays to catalog songs and diagnose unmatched plays."""
