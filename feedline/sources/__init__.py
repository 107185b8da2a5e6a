"""Sources: feed tables, search request bodies, the fetcher and the cursor-chain scan."""
