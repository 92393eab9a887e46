"""Account provisioning for field staff: requests and usernames from rosters, the account ledger, and audits."""
