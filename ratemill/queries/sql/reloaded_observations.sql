with chosen as materialized {{files_to_reload}}
from {{series_replaced}}
