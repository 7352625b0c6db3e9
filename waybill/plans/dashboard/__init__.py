"""Operations dashboard metrics and panels, computed from the stored event log."""
