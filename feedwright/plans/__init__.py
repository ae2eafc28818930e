"""The loyalty-programme pipeline: members, redemptions, marts, checks and whole runs."""
