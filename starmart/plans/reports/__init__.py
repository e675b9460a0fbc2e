"""Reports on investors, their accounts, funds, cash flow, compliance and referrals."""
