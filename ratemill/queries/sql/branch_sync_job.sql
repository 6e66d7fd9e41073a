from {{business_sync_job currencies=branch_currencies}}
