"""Column expression helpers. These functions build expressions from columns and never read tables."""
