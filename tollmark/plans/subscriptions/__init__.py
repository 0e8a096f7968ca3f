"""Reports on subscriptions, contracts (chains of subscriptions) and customers."""
